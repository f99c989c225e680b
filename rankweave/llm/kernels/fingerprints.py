"""Rabin-Karp fingerprints of the phrases in a block of text, with pointers to their locations.

In a *block*, every word is followed by a one-byte delimiter: a space within a segment, or a newline
at the end of one. A *pointer* is ``(words in phrase - 1) * words in block + index of first word``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rankweave.llm.kernels.runs import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    scramble,
    slices_by_size,
)
from rankweave.llm.kernels.text import Texts, Words

SPACE, PIECE_END = b" \n"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
SEPARATORS = bytes.maketrans(
    b"\t" + PHRASE_DELIMITERS, b" " + b"\n" * len(PHRASE_DELIMITERS)
)
# The base must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
BYTES_PER_COPY = 2**20
MAX_POINTERS = 2**31


class Occurrences(NamedTuple):
    """Phrase pointers and their occurrence counts, sorted by ascending fingerprint."""

    fingerprints: np.ndarray
    pointers: np.ndarray
    counts: np.ndarray


def split_into_blocks(texts: Texts, block_bytes: int) -> Iterator[bytes]:
    """Lowercase and segment the texts, then yield the segments in blocks of roughly equal size."""
    data = np.frombuffer(texts.data.lower().translate(SEPARATORS), np.uint8)
    data = np.insert(data, texts.offsets, PIECE_END).tobytes()
    for pattern, replacement in (
        (b"  ", b" "),
        (b" \n", b"\n"),
        (b"\n ", b"\n"),
        (b"\n\n", b"\n"),
    ):
        while pattern in data:
            data = data.replace(pattern, replacement)
    start, n_blocks = 1, -(-len(data) // block_bytes)
    while start < len(data):
        end = data.find(PIECE_END, start + len(data) // n_blocks) + 1 or len(data)
        yield data[start:end]
        start = end


def count_words(block: bytes) -> int:
    """Return the number of words in a block."""
    return block.count(SPACE) + block.count(PIECE_END)


def find_phrases(block: bytes, max_words: int, salt: int) -> Occurrences:
    """Fingerprint and count all n-grams of up to ``max_words`` words that lie within a segment.

    Occurrences are merged only after a word-by-word comparison, so every count is exact. A hash
    collision may leave a phrase with multiple entries.
    """
    words = _words(block)
    fingerprints, pointers = _fingerprint_runs(words, max_words, salt)
    order = np.argsort(fingerprints)
    fingerprints, pointers = fingerprints[order], pointers[order]

    is_group_start = run_starts(fingerprints)
    codes = words.encode()[1]
    duplicates = np.flatnonzero(~is_group_start)
    (extent, first_word), (prev_extent, prev_first_word) = (
        np.divmod(pointers[indices], len(codes))
        for indices in (duplicates, duplicates - 1)
    )
    is_collision = extent != prev_extent
    for i in range(max_words):
        curr, prev = (
            codes.take(start + i, mode="clip")
            for start in (first_word, prev_first_word)
        )
        is_collision |= (i <= extent) & (curr != prev)
    is_group_start[duplicates[is_collision]] = True

    group_starts = np.flatnonzero(is_group_start)
    counts = np.diff(group_starts, append=len(pointers)).astype(np.uint32)
    return Occurrences(fingerprints[group_starts], pointers[group_starts], counts)


def read_phrases(block: bytes, pointers: np.ndarray) -> Texts:
    """Resolve pointers to newline-terminated phrases."""
    words = _words(block)
    data = np.frombuffer(block, np.uint8)
    extents, first_words = np.divmod(pointers, len(words.starts))
    starts = words.starts[first_words]
    lengths = words.ends[first_words + extents] + 1 - starts
    offsets = lengths_to_offsets(lengths)
    buffer = np.empty(offsets[-1], np.uint8)
    for chunk in slices_by_size(lengths, BYTES_PER_COPY):
        buffer[offsets[chunk.start] : offsets[chunk.stop]] = data[
            concat_ranges(starts[chunk], lengths[chunk])
        ]
    buffer[offsets[1:] - 1] = PIECE_END
    return Texts(buffer.tobytes(), offsets)


def split_phrases(data: bytes) -> pa.Array:
    """Split the bytes from :func:`read_phrases` into phrases, keeping the trailing newlines."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == PIECE_END) + 1
    return Texts(data, np.append(0, ends)).column()


def _words(block: bytes) -> Words:
    data = np.frombuffer(block, np.uint8)
    ends = np.flatnonzero((data == SPACE) | (data == PIECE_END))
    return Words(block, np.append(0, ends[:-1] + 1), ends, np.array([0, len(ends)]))


def _fingerprint_runs(
    words: Words, max_words: int, salt: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram as the difference of two prefix hashes, divided by a power of the base."""
    n_words = len(words.starts)
    if n_words * max_words > MAX_POINTERS:
        raise ValueError(
            f"a stretch of {n_words} words without punctuation is too long"
        )
    powers, inverses = (
        np.cumprod(np.full(n_words, factor, np.uint64))
        for factor in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    )
    prefix_hashes = np.append(np.uint64(0), np.cumsum(words.hashes() * powers))
    has_next_word = np.frombuffer(words.data, np.uint8)[words.ends] == SPACE
    starts = np.arange(n_words)
    fingerprints = []
    pointers = []
    for extent in range(max_words):
        hashes = (
            prefix_hashes[starts + extent + 1] - prefix_hashes[starts]
        ) * inverses[starts]
        fingerprints.append(scramble(hashes + np.uint64(salt)))
        pointers.append((extent * n_words + starts).astype(np.uint32))
        starts = starts[has_next_word[starts + extent]]
    return np.concatenate(fingerprints), np.concatenate(pointers)
