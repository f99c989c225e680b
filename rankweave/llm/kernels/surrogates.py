"""Generate format-preserving surrogate values using only the shape of a mention."""

import unicodedata
from collections.abc import Mapping
from random import Random

from rankweave.llm.kernels.entities import (
    SECRET_KINDS,
    SPACED_KINDS,
    Mention,
    is_well_formed,
)
from rankweave.llm.kernels.name_words import FEMALE, MALE

# After this many collisions, allow longer surrogates to enlarge a shape's value space.
ATTEMPTS_PER_LENGTH = 3
HEX_LETTERS = {"f": "abcdef", "F": "ABCDEF"}

# Synthetic name components per script: consonants, vowels, female and male given name suffixes,
# then female and male family name suffixes.
NAME_SOUNDS = {
    "LATIN": ("bdfgklmnprstv", "aeiou", "na", "nus", "ner", "ner"),
    "CYRILLIC": ("бвгдклмнпрст", "аеиоу", "на", "мир", "нова", "нов"),
    "GREEK": ("βγδκλμνπρστ", "αειο", "νία", "νίος", "νάκη", "νάκης"),
}
# Female family name suffixes in Russian and Greek.
FEMALE_FAMILY_ENDINGS = ("а", "я", "α", "η", "ου")
# Scripts in which a character is a whole syllable.
SYLLABIC_SCRIPTS = ("CJK", "HANGUL")

_alphabets: dict[str, str] = {}


def get_mention_shape(mention: Mention) -> str:
    """Return the shape to preserve: role, gender and script for names, else character classes."""
    value = mention.value
    if mention.kind == "name":
        role, _, gender = mention.role.partition(" ")
        if role == "family":
            gender = FEMALE if value.endswith(FEMALE_FAMILY_ENDINGS) else MALE
        return f"{role} {gender} {_alphabet(value[0])[0]}"
    placeholders = {char: _alphabet(char)[0] for char in set(value)}
    if mention.kind in (*SECRET_KINDS, "ipv6") and not value.lower().strip(
        "0123456789abcdef:-"
    ):
        placeholders |= {
            char: name for name, letters in HEX_LETTERS.items() for char in letters
        }
    return "".join(map(placeholders.get, value))


def generate_surrogate(
    kind: str,
    prefix: str,
    shape: str,
    attempt: int,
    rng: Random,
    given_names: Mapping[str, str],
) -> str:
    """Generate a well-formed value matching ``shape``.

    After repeated collisions the value may be longer, if its kind allows it.
    """
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind == "name":
        return _generate_name(*shape.split(" "), extra_length, rng, given_names)
    if kind == "ipv4":
        octets = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
        choices = (
            range(1, 256) if extra_length else octets[len(part)]
            for part in shape.split(".")
        )
        return ".".join(str(rng.choice(choice)) for choice in choices)
    if kind in ("email", *SECRET_KINDS):
        shape = next(filter(str.isalnum, shape)) * extra_length + shape
    alphabets = {char: HEX_LETTERS.get(char) or _alphabet(char) for char in set(shape)}
    while True:
        value = "".join(rng.choice(alphabets[char]) for char in shape)
        if is_well_formed(kind, prefix + value) and (
            kind != "phone" or value[0] not in "01"
        ):
            return value


def substitute_initial(letter: str, rng: Random) -> str:
    """Map a letter through a random cyclic permutation of its alphabet to avoid collisions."""
    letters = rng.sample(_alphabet(letter), len(_alphabet(letter)))
    return letters[letters.index(letter) - 1]


def render_surrogate(kind: str, original: str, surrogate: str) -> str:
    """Format a surrogate to match the layout and letter case of the original mention."""
    if kind in SPACED_KINDS:
        chars = iter(surrogate)
        return "".join(next(chars) if char.isalnum() else char for char in original)
    if kind in SECRET_KINDS:
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind == "name":
        return surrogate.capitalize()
    char_pairs = zip(surrogate, original.rjust(len(surrogate)))
    return "".join(new.upper() if old.isupper() else new for new, old in char_pairs)


def _generate_name(
    role: str,
    gender: str,
    letter: str,
    extra_length: int,
    rng: Random,
    given_names: Mapping[str, str],
) -> str:
    script, gender = _script(letter), gender or rng.choice([FEMALE, MALE])
    if role == "given" and not extra_length:
        candidates = [
            n for n, g in given_names.items() if g == gender and _script(n[0]) == script
        ]
        if candidates:
            return rng.choice(candidates)
    if script not in NAME_SOUNDS:
        length = extra_length + (2 if script in SYLLABIC_SCRIPTS else 6)
        return "".join(rng.choices(_alphabet(letter), k=length))
    consonants, vowels, *suffixes = NAME_SOUNDS[script]
    syllables = (
        rng.choice(consonants) + rng.choice(vowels) for _ in range(2 + extra_length)
    )
    return "".join(syllables) + suffixes[2 * (role == "family") + (gender == MALE)]


def _alphabet(char: str) -> str:
    """Return the characters of the same category and script in the same 128-code-point block.

    A non-alphanumeric character maps only to itself.
    """
    if char not in _alphabets:
        block_start = ord(char) // 128 * 128
        char_class = (unicodedata.category(char), _script(char))
        candidates = (
            map(chr, range(block_start, block_start + 128)) if char.isalnum() else char
        )
        matches = (
            c for c in candidates if (unicodedata.category(c), _script(c)) == char_class
        )
        _alphabets[char] = "".join(matches)
    return _alphabets[char]


def _script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]
