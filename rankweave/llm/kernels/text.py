"""Block-wise word splitting and hashing for texts stored as flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rankweave.kernels.arrays import Batches
from rankweave.llm.kernels.runs import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    scramble,
    slices_by_size,
)

BLOCK_BYTES = 2**19
LONG_WORD_BYTES = 32
LEADING_BYTE_MASKS = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)
WHITESPACE = b" \t\n\v\f\r"

# Byte class lookup tables for Texts.split. A word is a run of bytes with the same nonzero class.
WORD_CLASSES = bytes(byte not in WHITESPACE for byte in range(256))
LINE_CLASSES = bytes(byte != ord("\n") for byte in range(256))


class Texts(NamedTuple):
    """A batch of texts in one byte buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    @classmethod
    def of_numbers(cls, values: np.ndarray, offsets: np.ndarray) -> Texts:
        """Build from the raw bytes of a numeric array, with one text per group."""
        return cls(values.tobytes(), offsets * values.itemsize)

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def each(self) -> list[bytes]:
        """Return the texts as a list of byte strings."""
        return [self.data[start:end] for start, end in pairwise(self.offsets.tolist())]

    def decoded(self) -> list[str]:
        """Decode the texts as UTF-8, using the replacement character for invalid bytes."""
        return [text.decode(errors="replace") for text in self.each()]

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def classify(self, class_table: bytes) -> np.ndarray:
        """Look up the class of each byte in ``class_table``."""
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def split(self, class_table: bytes = WORD_CLASSES) -> Words:
        """Split the texts into words, on ASCII whitespace by default."""
        return self.split_runs(self.classify(class_table))

    def split_runs(self, byte_classes: np.ndarray) -> Words:
        """Split the texts into words, one per run of bytes with the same nonzero class."""
        is_boundary = np.append(run_starts(byte_classes), True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


class Words(NamedTuple):
    """Words as spans of ``data``; ``offsets[i]`` is the index of the first word of text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        words = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return words.dictionary, words.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by mixing its length with eight bytes at a time."""
        windows = _uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = scramble(
            hashes
            ^ windows[self.starts] & LEADING_BYTE_MASKS.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            mask = LEADING_BYTE_MASKS.take(lengths[pending] - offset, mode="clip")
            hashes[pending] = scramble(
                hashes[pending] ^ windows[self.starts[pending] + offset] & mask
            )
            pending = pending[lengths[pending] > offset + 8]
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each ``width``-word shingle, and per-text offsets into them.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        n_words = np.diff(self.offsets)
        padded_offsets = lengths_to_offsets(n_words + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = self.hashes()
        combined = np.zeros(padded_offsets[-1], np.uint64)
        for position in range(width):
            combined *= np.uint64(0x9E3779B97F4A7C15)
            combined += padded[position : position + len(combined)]
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        return scramble(
            combined[concat_ranges(padded_offsets[:-1], n_shingles)]
        ), lengths_to_offsets(n_shingles)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split rows into blocks under twice ``block_bytes``; an oversized text gets its own block."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes)


def split_batches_by_text_size(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches by the byte size of their ``text`` column."""
    for batch in batches:
        for rows in block_slices(batch["text"], block_bytes):
            yield batch[rows]


def eight_byte_words(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian integer, zero-padding at the end."""
    return _uint64_view(data).astype(np.uint64)


def remove_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Remove the given spans from a text. The spans must be sorted and disjoint."""
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def _uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))
