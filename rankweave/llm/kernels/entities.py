"""Regex-based detection of fixed-format PII and secrets in text."""

from collections.abc import Iterable, Iterator
from ipaddress import ip_address
from typing import NamedTuple

import regex

# In each pattern, the ``value`` group is replaced. The ``kept`` group is a non-sensitive part of
# the entity and is preserved. When matches overlap, the earlier pattern takes precedence.
PATTERN_TEXTS = {
    "login": r"(?<= :// [^\s:/@]{0,64} ) : (?P<value> [^\s/@]{1,256} ) @",
    "email": r"""
        (?<![\w.%+-]) (?P<value> [\w.%+-]{1,64} @ (?:[\w-]{1,63}\.){1,8} ) (?P<kept> \p{L}{2,24} )
    """,
    "secret": r"""
        \b (?P<kept> AKIA | ASIA ) (?P<value> [A-Z0-9]{16} ) \b
      | \b (?P<kept> gh[opsu]_ | sk- | xox[bp]- ) (?P<value> [A-Za-z0-9_-]{20,} )
      | (?i: passw(?:or)?d | secret | token | api[_-]?key ) ["']? [ ]?
        (?: = | : (?= [ ]? \S{0,256}? [0-9"'] ) ) [ ]? ["']? (?P<value> [^\s"']{5,} [^\s"'.,;] )
    """,
    "iban": r"""
        \b (?P<kept>[A-Z]{2}) (?P<value> [0-9]{2} (?:[ ]?[A-Z0-9]{4}){3,7} (?:[ ]?[0-9]{1,3})? ) \b
    """,
    "card": r"""
        (?P<kept> [2-6] ) (?<![\w+].)
        (?P<value> [0-9]{12,18} | [0-9]{3} (?:[ -][0-9]{4}){3} | [0-9]{3}[ -][0-9]{6}[ -][0-9]{5} )
        \b
    """,
    "ipv4": r"(?<!\w|[0-9]\.) (?P<value> [0-9]{1,3} (?:\.[0-9]{1,3}){3} ) (?!\w|\.[0-9])",
    "ipv6": r"(?<![\w:]) (?P<value> [0-9a-fA-F]{4} (?: ::? [0-9a-fA-F]{1,4} ){1,7} ) (?![\w:])",
    "ssn": r"(?<![\w-]) (?P<value> [0-9]{3}-[0-9]{2}-[0-9]{4} ) (?![\w-])",
    "phone": r"""
        (?<!\w) (?:\+1[ .-]?)?
        (?P<value> (?: \([0-9]{3}\)[ ]? | [0-9]{3}[.-] ) [0-9]{3}[.-][0-9]{4} ) (?![\w-])
      | \+ [0-9]{1,3} [ .-] (?P<value> \(? [0-9] (?: \)? [ .-]? [0-9] ){6,11} ) (?!\w)
      | \+ (?: [17] | [0-9]{2} ) (?P<value> [0-9]{8,12} ) (?!\w)
      | (?<! [\w.,/-] | [0-9][ ] ) 0 (?= (?: [ ./)-]{0,2} [0-9] ){8} )
        (?P<value> [1-9] (?P<gap> [ .-] ) [0-9]{2} (?: (?P=gap) [0-9]{2} ){3}
                 | [1-9][0-9]{1,3} (?: \)[ ]? | [ /-] ) [0-9]{3,4} [ -]? [0-9]{3,4} )
        (?! \w | [ .-][0-9] )
    """,
}
PATTERNS = {
    kind: regex.compile(text, regex.VERBOSE) for kind, text in PATTERN_TEXTS.items()
}
# Prefilter: no pattern spans lines, and a line can only match if it contains one of these.
PATTERN_HINTS = (*"0123456789@=:_-", "AKIA", "ASIA")
# Matches the body of a private key, even if the END line is missing.
PRIVATE_KEY = regex.compile(
    r"""-----BEGIN [ A-Z0-9]{0,32} [ ]PRIVATE[ ]KEY (?:[ ]BLOCK)? ----- \s*
        (?P<value> .{1,16384}? (?= \s? -----END ) | (?: \s* [A-Za-z0-9+/=]{16,} )+ )""",
    regex.VERBOSE | regex.DOTALL,
)

# Case-sensitive entity kinds, whose surrogates may be of any length.
SECRET_KINDS = ("login", "secret", "private_key")
# Entity kinds whose spaces, dashes and brackets are only formatting and do not affect identity.
SPACED_KINDS = ("iban", "card", "ssn", "phone")


class Mention(NamedTuple):
    """An entity mention spanning characters ``start`` to ``end`` of a text.

    Mentions with the same ``kind``, ``kept`` and ``value`` refer to the same entity.
    """

    start: int
    end: int
    kind: str
    kept: str
    value: str
    role: str = ""


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in a text, sorted by position."""
    return drop_overlapping_spans(_find_pattern_mentions(text), len(text))


def drop_overlapping_spans(spans: Iterable[tuple], text_length: int) -> list[tuple]:
    """Drop each ``(start, end, ...)`` span that overlaps one already selected; sort the rest."""
    selected, covered = [], bytearray(text_length)
    for span in spans:
        start, end = span[:2]
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            selected.append(span)
    return sorted(selected)


def is_well_formed(kind: str, entity: str) -> bool:
    """Validate card (Luhn) and IBAN checksums and IP addresses. Other kinds always pass."""
    if kind == "card":
        weighted = (
            int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(entity))
        )
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    if kind == "iban":
        return (
            int("".join(str(int(char, 36)) for char in entity[4:] + entity[:4])) % 97
            == 1
        )
    if kind in ("ipv4", "ipv6"):
        try:
            ip_address(entity)
        except ValueError:
            return False
    return True


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    def has_hint(segment: str) -> bool:
        return any(hint in segment for hint in PATTERN_HINTS)

    if "PRIVATE KEY" in text:
        yield from _matches(text, 0, {"private_key": PRIVATE_KEY})
    start = 0
    for line in text.split("\n") if has_hint(text) else []:
        if has_hint(line):
            yield from _matches(line, start, PATTERNS)
        start += len(line) + 1


def _matches(text: str, offset: int, patterns: dict) -> Iterator[Mention]:
    for kind, pattern in patterns.items():
        for match in pattern.finditer(text):
            preserved = match.groupdict().get("kept") or ""
            value = match["value"]
            if kind in SPACED_KINDS:
                value = "".join(filter(str.isalnum, value))
            elif kind not in SECRET_KINDS:
                preserved = preserved.lower()
                value = value.lower()
            if is_well_formed(kind, preserved + value) and any(map(str.isalnum, value)):
                yield Mention(
                    *(offset + pos for pos in match.span("value")),
                    kind,
                    preserved,
                    value
                )
