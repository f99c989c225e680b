"""Shuffle and storage format for vectors: thousands per row, packed in a NumPy record array.

Spark shuffles each packed row, or *piece*, at memory-copy speed. Its vectors belong to one chunk
and are next needed in the same wave, ``due``. An unscheduled piece has a negative ``due`` and is
contained in a single page.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rankweave.kernels.arrays import (
    Batches,
    as_lists,
    as_matrix,
    split_by_keys,
    iter_rows,
)
from rankweave.kernels.wavefront import Wavefront

# ``kind`` is the side (user or item). ``finite`` flags the factors whose weights are all finite.
PIECE_SCHEMA = (
    "kind int, chunk int, position bigint, records binary, finite array<boolean>, "
    "lane int, due bigint"
)
VECTOR_SCHEMA = "position bigint, id bigint, n_ratings bigint, vec array<double>"
BYTES_PER_PIECE = 2**20
NOT_SCHEDULED = -1


def vector_record_dtype(width: int) -> np.dtype:
    """Return the record dtype for one id. ``vec`` concatenates one or more models' weights."""
    int_fields = [(name, "<i8") for name in ("position", "id", "n_ratings")]
    return np.dtype([*int_fields, ("vec", "<f8", (width,))])


def vectors_per_piece(records: np.ndarray) -> int:
    """Return how many records of this dtype fit in a piece."""
    return max(1, BYTES_PER_PIECE // records.itemsize)


def to_planes(records: np.ndarray) -> bytes:
    """Serialize records as byte planes (all first bytes, then all second...) to aid compression."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()


def from_planes(packed: bytes, width: int) -> np.ndarray:
    """Deserialize the output of :func:`to_planes`."""
    dtype = vector_record_dtype(width)
    planes = np.frombuffer(packed, np.uint8).reshape(dtype.itemsize, -1)
    return planes.T.copy().view(dtype).ravel()


class VectorCache(NamedTuple):
    """A task's in-memory vectors for one side, sorted by position."""

    records: np.ndarray
    positions: np.ndarray

    @classmethod
    def open(cls, pieces: Iterable[dict], width: int) -> VectorCache:
        """Load pieces one at a time, in any order, sorting the records only if necessary."""
        buffer = bytearray()
        for piece in pieces:
            buffer += from_planes(piece["records"], width).data
        records = np.frombuffer(buffer, vector_record_dtype(width))
        if (records["position"][1:] < records["position"][:-1]).any():
            records = records.take(np.argsort(records["position"], kind="stable"))
        return cls(records, records["position"].copy())

    def find(self, positions: np.ndarray) -> np.ndarray:
        """Return the record index of each position, raising ``LookupError`` if any is missing."""
        indices = np.searchsorted(self.positions, positions)
        if not np.array_equal(self.positions.take(indices, mode="clip"), positions):
            raise LookupError("a tile lacks some of its vectors")
        return indices


def pack_vectors(batches: Batches, front: Wavefront, width: int) -> Batches:
    """Pack rows of vectors, sorted by kind and position, into pieces."""
    for (side,), group in split_by_keys(batches, "kind"):
        records = np.empty(len(group), vector_record_dtype(width))
        for name in ("position", "id", "n_ratings"):
            records[name] = group[name].to_numpy()
        records["vec"] = as_matrix(group["vec"], width)
        yield from split_into_pieces(front, side, records, NOT_SCHEDULED)


def unpack_vectors(batches: Batches, width: int, columns: slice) -> Batches:
    """Unpack pieces into one row per vector, keeping the weights selected by ``columns``."""
    for piece in iter_rows(batches):
        records = from_planes(piece["records"], width)
        int_fields = {name: records[name] for name in ("position", "id", "n_ratings")}
        yield pa.record_batch(
            {**int_fields, "vec": as_lists(records["vec"][:, columns])}
        )


def split_into_pieces(
    front: Wavefront, side: int, records: np.ndarray, due_waves: np.ndarray | int
) -> Batches:
    """Split records, sorted by due wave and then by position, into pieces."""
    batch_size = vectors_per_piece(records)
    due_waves = np.broadcast_to(due_waves, len(records))
    for offset in range(0, len(records), batch_size):
        batch = records[offset : offset + batch_size]
        due = due_waves[offset : offset + batch_size]
        chunks = front.chunk_at(side, batch["position"])
        pages = np.where(due < 0, batch["position"] // front.page_size, 0)
        starts = np.append(
            0, np.flatnonzero(np.diff(chunks) | np.diff(pages) | np.diff(due)) + 1
        )
        yield pa.record_batch(
            {
                "kind": np.full(len(starts), side, np.int32),
                "chunk": chunks[starts].astype(np.int32),
                "position": batch["position"][starts],
                "records": pa.array(
                    map(to_planes, np.split(batch, starts[1:])), pa.binary()
                ),
                "finite": as_lists(
                    np.logical_and.reduceat(np.isfinite(batch["vec"]), starts)
                ),
                "lane": front.lane(side, chunks[starts], due[starts]).astype(np.int32),
                "due": due[starts].astype(np.int64),
            }
        )
