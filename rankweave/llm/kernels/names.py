"""Detect candidate person-name spans in text and count how their words are used elsewhere."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import regex

from rankweave.llm.kernels import name_words as lists
from rankweave.llm.kernels.name_words import FEMALE, MALE, UNKNOWN
from rankweave.llm.kernels.runs import owners
from rankweave.llm.kernels.text import Texts

# Confidence levels for a word in a span, assigned without corpus statistics.
SURE = "sure"
LISTED = "listed"
UNLISTED = "unlisted"
INITIAL = "initial"
MAX_NAME_WORDS = 4

# A capitalized word (including forms like O'Neil and Jean-Luc), or an initial before a period.
REST_OF_WORD = r"(?:['’]\p{Lu})?\p{L}[\p{L}\p{M}]*(?:-\p{Lu}[\p{L}\p{M}]+)*\b"
WORD = rf"\p{{Lu}}(?<!\w.)\p{{M}}*(?:{REST_OF_WORD}|(?=\.))"
GAP = rf"[.,]?\p{{Zs}}(?:(?:{'|'.join(sorted(lists.PARTICLES))})\p{{Zs}}){{0,2}}|\.-?"
CAPITALIZED = regex.compile(WORD)
CAPITALIZED_SEQUENCE = regex.compile(rf"(?P<word>{WORD})(?:(?:{GAP})(?P<word>{WORD}))+")
SENTENCE_START = regex.compile(r"(?<=(?:^|[.!?:\n])[\s\p{P}]{0,8})")
AFTER_ARTICLE = regex.compile(
    rf"(?i)(?<=\b(?:{'|'.join(sorted(lists.ARTICLES))})\p{{Zs}})"
)
PERSON_CONTEXT = regex.compile(
    rf"(?:['’]s|\p{{Zs}}(?:{'|'.join(sorted(lists.SPEECH_VERBS))}))\b"
)

CASELESS_HINT = re.compile("[\u0590-\u1cff\u3040-\ud7ff]")
CASELESS_WORD = regex.compile(r"\b[\p{Lo}\p{Lu}][\p{L}\p{M}]+")
UNSPACED_RUN = regex.compile(r"[\p{Han}\p{Hangul}]{2,}")
BEFORE_TITLE = regex.compile(
    rf"[{lists.CHINESE_FAMILY_NAMES}]\p{{Han}}{{0,2}}(?={'|'.join(lists.CHINESE_TITLES)})"
    rf"|(?:\p{{Han}}{{2,4}}|\p{{Katakana}}[\p{{Katakana}}ー]+)(?={'|'.join(lists.JAPANESE_TITLES)})"
    rf"|\b\p{{Hangul}}{{2,4}}(?= (?:{'|'.join(lists.KOREAN_TITLES)}))"
)

ACCENTS = dict.fromkeys(range(0x300, 0x370))
LETTER_CLASSES = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))
# Suffixes used to infer the gender of given names that are not in the word list.
GENDER_ENDINGS = {
    FEMALE: ("a", "а", "я", "α", "η"),
    MALE: ("o", "os", "us", "ος", "ης"),
}


class NameWord(NamedTuple):
    """A word, including leading particles, in the candidate span starting at offset ``span``.

    ``is_supported`` is true if an initial, title or greeting suggests that the span is a name.
    """

    start: int
    end: int
    value: str
    role: str
    span: int
    standing: str
    is_supported: bool = False


def fold_case_and_accents(word: str) -> str:
    """Lowercase a word and strip its accents so that variants of a name compare equal."""
    if word.isascii():
        return word.lower()
    unaccented = unicodedata.normalize("NFD", word.lower()).translate(ACCENTS)
    return unicodedata.normalize("NFC", unaccented)


@dataclass
class _Span:
    """Capitalized words as ``(start, end, text)``, with any preceding title or greeting."""

    cue: str = ""
    words: list[tuple[int, int, str]] = field(default_factory=list)
    is_inverted: bool = False


class NameRecognizer:
    """Finds spans of capitalized words, initials and particles, and names in caseless scripts.

    Words are labeled ``SURE`` after a title, or from a known given name onward. Other candidates
    are resolved using corpus statistics (:mod:`rankweave.llm.person_names`).
    """

    def __init__(self, given_names: Mapping[str, str] = lists.GIVEN_NAMES):
        self._genders = {
            fold_case_and_accents(name): gender for name, gender in given_names.items()
        }

    def words(self, text: str) -> Iterator[NameWord]:
        """Yield the words of every candidate name span in the text."""
        for match in CAPITALIZED_SEQUENCE.finditer(text):
            for span in self._spans(text, match.spans("word")):
                if len(span.words) + bool(span.cue) > 1:
                    yield from self._judged(text, span)
        if CASELESS_HINT.search(text):
            yield from self._caseless(text)

    def _spans(self, text: str, word_offsets: list[tuple[int, int]]) -> Iterator[_Span]:
        span = _Span()
        prev_end = word_offsets[0][0]
        prev_word = ""
        for start, end in word_offsets:
            separator = text[prev_end:start]
            word = text[start:end]
            lowered = word.lower()
            is_cue = lowered in lists.TITLES or lowered in lists.GREETINGS
            is_boundary = is_cue or len(word) > 1 and lowered in lists.FUNCTION_WORDS
            if separator.startswith(","):
                is_given = (
                    fold_case_and_accents(word) in self._genders
                    or prev_word.isupper()
                    and not word.isupper()
                )
                extends_span = len(span.words) == 1 and len(prev_word) > 1 and is_given
                span.is_inverted |= extends_span and not is_boundary
            else:
                extends_span = (
                    not separator.startswith(".")
                    or len(prev_word) == 1
                    or not span.words
                )
            if is_boundary or not extends_span or len(word) > 1 and word == prev_word:
                yield span
                span, separator = _Span(lowered * is_cue), ""
            if not is_boundary:
                particles = separator.lstrip(".,-").lstrip()
                span.words.append((start - len(particles), end, word))
            prev_end, prev_word = end, word
        yield span

    def _judged(self, text: str, span: _Span) -> Iterator[NameWord]:
        values = [fold_case_and_accents(word) for *_, word in span.words]
        n_words = [*(value in lists.NON_PERSON_WORDS for value in values), True].index(
            True
        )
        non_initials = [i for i in range(n_words) if len(values[i]) > 1]
        span_start = span.words[0][0]
        gender = lists.TITLES.get(span.cue)
        starts_sentence = not span.cue and SENTENCE_START.match(text, span_start)

        if gender is not None:
            name_start = 0
        elif span.is_inverted:
            name_start = (
                0
                if span.words[0][2].isupper() and values[1] in self._genders
                else n_words
            )
        else:
            name_start = next(
                (i for i in non_initials[:-1] if values[i] in self._genders), n_words
            )
        # A sentence-initial letter is not evidence of a name, as it can be a sentence by itself.
        is_supported = bool(span.cue) or any(
            len(x) == 1 for x in values[bool(starts_sentence) :]
        )
        is_non_person = n_words < len(values) or AFTER_ARTICLE.match(text, span_start)
        is_heading = len(non_initials) > MAX_NAME_WORDS or all(
            word.isupper() for *_, word in span.words
        )
        is_candidate = len(non_initials) + is_supported > 1 and not (
            is_non_person or is_heading
        )
        if not non_initials or name_start == n_words and not is_candidate:
            return

        # Truncate long spans, since capitalization in a heading continues past the name.
        confirmed = [i for i in non_initials if i >= name_start]
        confirmed = range(
            name_start,
            n_words if len(confirmed) <= MAX_NAME_WORDS else confirmed[1] + 1,
        )
        family_idx = non_initials[0] if span.is_inverted else non_initials[-1]
        for i in range(
            bool(starts_sentence and name_start == 1 and len(values[0]) > 1), n_words
        ):
            is_listed = values[i] in self._genders or values[i] in lists.AMBIGUOUS_NAMES
            confidence = SURE if i in confirmed else LISTED if is_listed else UNLISTED
            role = (
                self._role(values[i], i == family_idx, gender)
                if i in non_initials
                else INITIAL
            )
            yield NameWord(
                *span.words[i][:2],
                values[i],
                role,
                span_start,
                confidence,
                is_supported,
            )

    def _role(self, value: str, is_family: bool, title_gender: str | None) -> str:
        if value in self._genders:
            return f"given {self._genders[value]}"
        inferred = (
            gender
            for gender, suffixes in GENDER_ENDINGS.items()
            if value.endswith(suffixes)
        )
        return (
            "family"
            if is_family
            else f"given {title_gender or next(inferred, UNKNOWN)}"
        )

    def _caseless(self, text: str) -> Iterator[NameWord]:
        """Yield name words in caseless scripts.

        Matches a word adjacent to a title, or a known given name together with the word after it.
        """
        for match in BEFORE_TITLE.finditer(text):
            yield NameWord(
                *match.span(),
                fold_case_and_accents(match[0]),
                "family",
                match.start(),
                SURE,
            )
        words = list(CASELESS_WORD.finditer(text))
        for prev, word in zip(words, words[1:]):
            is_given = fold_case_and_accents(prev[0]) in self._genders
            is_adjacent = text[prev.end() : word.start()] in (" ", ". "[is_given:])
            is_cue = is_given or prev[0] in lists.TITLES
            if is_adjacent and is_cue and CASELESS_HINT.match(prev[0]):
                for part in (prev, word)[not is_given :]:
                    role = self._role(fold_case_and_accents(part[0]), True, None)
                    yield NameWord(
                        *part.span(),
                        fold_case_and_accents(part[0]),
                        role,
                        prev.start(),
                        SURE,
                    )


def find_single_word_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` offsets of every word that could be a standalone name."""
    yield from (match.span() for match in CAPITALIZED.finditer(text))
    if CASELESS_HINT.search(text):
        yield from (match.span() for match in CASELESS_WORD.finditer(text))
        for start, end in (match.span() for match in UNSPACED_RUN.finditer(text)):
            yield from (
                (pos, pos + n) for n in (2, 3, 4) for pos in range(start, end - n + 1)
            )


def capitalization_implies_name(text: str, start: int, end: int) -> bool:
    """Return whether context marks a capitalized word as a name, even if it is a common word."""
    return not SENTENCE_START.match(text, start) or bool(
        PERSON_CONTEXT.match(text, end)
    )


def count_word_usage(texts: Texts) -> Iterator[tuple[str, int, int]]:
    """Yield ``(word, document frequency, non-name document frequency)`` for each distinct spelling.

    A non-name use is lowercase or follows an article. Each text counts only once, so a text that
    repeats a phrase many times cannot skew the counts.
    """

    def count_docs(positions: np.ndarray | slice) -> list[int]:
        pairs = pc.unique(
            owners(tokens.offsets)[positions] << 32 | codes[positions]
        ).to_numpy()
        return np.bincount(pairs % 2**32, minlength=len(words)).tolist()

    vocabulary, codes = (tokens := texts.split(LETTER_CLASSES)).encode()
    words = Texts.of(vocabulary).decoded()
    is_article = np.array([word.lower() in lists.ARTICLES for word in words], bool)[
        codes
    ]
    is_article[1:] &= ~np.array([word in lists.PARTICLES for word in words], bool)[
        codes[:-1]
    ]
    after_article_counts = count_docs(np.flatnonzero(is_article[:-1]) + 1)
    for word, n_docs, n_after_article in zip(
        words, count_docs(slice(None)), after_article_counts
    ):
        yield word, n_docs, n_docs if word.islower() else n_after_article
