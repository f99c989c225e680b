"""Pre-tokenization: split texts into the words to which BPE merges are applied."""

from __future__ import annotations

import json
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from rankweave.llm.kernels.runs import lengths_to_offsets
from rankweave.llm.kernels.text import WHITESPACE, Texts, Words

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100 up.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
HIDDEN_BYTES = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
BYTE_TO_UNICODE = [
    chr(256 + HIDDEN_BYTES.index(byte) if byte in HIDDEN_BYTES else byte)
    for byte in range(256)
]

PUNCTUATION_BYTES = b".,;:!?"
# The second-to-last byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
# The code points of most Latin, Greek and Cyrillic letters.
COMMON_SCRIPTS = [*range(0x180), *range(0x386, 0x460)]

# Normalizer and pre-tokenizer steps that never use context across the start of a whitespace run,
# or across punctuation (PUNCTUATION_BYTES) that follows a letter.
LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


class ByteLevelWords(NamedTuple):
    """The words in a batch of chunks, encoded as one token id per byte."""

    tokens: np.ndarray
    word_offsets: np.ndarray
    chunk_offsets: np.ndarray


class Pretokenizer:
    """Applies the added tokens, normalizer and word splitter of a tokenizer definition.

    Texts are split into *chunks* that can be encoded independently, so each distinct chunk is
    encoded once. Most are *plain*: one word of common letters with an optional leading space. Only
    the rest need the Unicode tables of ``tokenizers``, which differ from Python's in rare cases.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = {char: model["vocab"][char] for char in BYTE_TO_UNICODE}
        self._final_ids = {
            char: model["vocab"][char + suffix] for char in BYTE_TO_UNICODE
        }
        self._added_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        added_patterns = map(re.escape, sorted(self._added_ids, key=len, reverse=True))
        self._added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})")

        preprocessing = {
            name: definition[name] for name in ("normalizer", "pre_tokenizer")
        }
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(preprocessing | empty_model)
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        steps = [
            step
            for component in preprocessing.values()
            for step in flatten_steps(component)
        ]
        probe_words = self._words("A b")
        self._is_local = (
            all(any(step == step | local for local in LOCAL_STEPS) for step in steps)
            and set(WHITESPACE + PUNCTUATION_BYTES).isdisjoint(
                "".join(self._added_ids).encode()
            )
            and not any(map(str.isalpha, self._added_ids))
            and len(probe_words) == 2
        )
        self._lowers = probe_words[0] == "a"
        self._drops_spaces = probe_words[-1] == "b"
        letters = filter(str.isalpha, map(chr, COMMON_SCRIPTS))
        plain_letters = "".join(
            c for c in letters if c.isascii() or self._normalized(c) == c
        )
        self._plain_pattern = f"^ ?[{plain_letters}]+$"

    def cut(self, texts: Texts) -> Words:
        """Split texts into contiguous chunks, or one chunk per text if any step is non-local."""
        data = np.frombuffer(texts.data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._is_local:
            spaces, punctuation = (
                _find_byte_positions(texts, byte_values)
                for byte_values in (WHITESPACE, PUNCTUATION_BYTES)
            )
            prev_byte, second_prev_byte = (
                data.take(spaces - lag, mode="clip") for lag in (1, 2)
            )
            after_wide_space = (prev_byte >= 0x80) & np.isin(
                second_prev_byte, list(WIDE_SPACE_BYTES)
            )
            is_boundary[spaces] = (prev_byte > ord(" ")) & ~after_wide_space
            prev_lower = data[punctuation - 1] | 0x20
            is_boundary[punctuation] = (prev_lower >= ord("a")) & (
                prev_lower <= ord("z")
            )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(
            texts.data,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, texts.offsets),
        )

    def is_plain(self, chunks: pa.Array) -> np.ndarray:
        """Return a mask of the chunks that :meth:`spell_plain` can encode."""
        matches = pc.match_substring_regex(chunks, self._plain_pattern)
        return matches.to_numpy(zero_copy_only=False) & self._is_local

    def spell_plain(self, chunks: pa.Array) -> ByteLevelWords:
        """Encode each plain chunk as a single byte-level word."""
        words = Texts.of(pc.ascii_ltrim(chunks, " ") if self._drops_spaces else chunks)
        data = np.frombuffer(
            words.data.lower() if self._lowers else words.data, np.uint8
        )
        tokens = np.array([*self._inner_ids.values()])[data]
        ends = words.offsets[1:] - 1
        tokens[ends] = np.array([*self._final_ids.values()])[data[ends]]
        return ByteLevelWords(tokens, words.offsets, np.arange(len(chunks) + 1))

    def spell(self, chunks: pa.Array) -> ByteLevelWords:
        """Encode arbitrary chunks as byte-level words. An added token becomes a single-id word."""
        by_chunk = [self._spell_chunk(chunk) for chunk in chunks.to_pylist()]
        words = list(chain.from_iterable(by_chunk))
        tokens = np.fromiter(chain.from_iterable(words), np.int64)
        return ByteLevelWords(
            tokens,
            lengths_to_offsets([*map(len, words)]),
            lengths_to_offsets([*map(len, by_chunk)]),
        )

    def _spell_chunk(self, chunk: str) -> list[list[int]]:
        words = []
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                words.append([self._added_ids[part]])
            elif part:
                for word in self._words(part):
                    words.append(
                        [
                            *map(self._inner_ids.get, word[:-1]),
                            self._final_ids[word[-1]],
                        ]
                    )
        return words

    def _words(self, text: str) -> list[str]:
        return [
            word for word, _ in self._splitter.pre_tokenize_str(self._normalized(text))
        ]

    def _normalized(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )


def flatten_steps(component: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer definition into an ordered list of steps."""
    if component is None or component["type"] != "Sequence":
        return [component] if component else []
    children = component.get("normalizers") or component.get("pretokenizers") or []
    return [step for child in children for step in flatten_steps(child)]


def _find_byte_positions(texts: Texts, byte_values: bytes) -> np.ndarray:
    return np.flatnonzero(
        texts.classify(bytes(byte in byte_values for byte in range(256))).view(bool)
    )
