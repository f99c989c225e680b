"""Find passages whose compact windows share MinHash values with other documents.

There is roughly one window per three words, so windows are shuffled as packed entries: first by
MinHash, to look up the first occurrence of each hash, and then back by document. To limit skew, a
task sends only the first few windows of a hot key through the lookup. The rest are deferred in
separate rows and resolved to the first occurrence with a join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rankweave.kernels.arrays import Batches
from rankweave.llm.corpus import DOC_KEY, Workspace, total_text_bytes
from rankweave.llm.exchange import Entries, Exchange, make_entries
from rankweave.llm.kernels.pages import STARTS_PER_PAGE, hash_page_keys
from rankweave.llm.kernels.passages import compact_windows, find_overlaps
from rankweave.llm.kernels.runs import owners, concat_ranges, run_starts, scramble
from rankweave.llm.kernels.text import Texts
from rankweave.operators.joins import skew_join

BYTES_PER_WORD = 6
WINDOWS_PER_KEY = 16
WINDOWS_PER_ROW = 128

# A window's minimum-length passages start at word offsets in ``[start, start + n_starts)``.
LOCATION_FIELDS = [
    ("id", "i8"),
    ("tag", "i8"),
    ("start", "i4"),
    ("n_starts", "u2"),
    ("function", "u1"),
]
WINDOW_DTYPE = np.dtype([("key", "i8"), *LOCATION_FIELDS, ("route", "u1")])
# In a resolved pointer, ``key`` identifies the page where the MinHash first occurs.
POINTER_DTYPE = np.dtype([("key", "i8"), *LOCATION_FIELDS])
BY_KEY, AHEAD_OF_OTHERS, WAITING = range(3)
POINTER_COLUMNS = ["key", "source", "pointers"]


@dataclass(frozen=True)
class WindowJoin:
    """Finds passages of ``length`` shingles that share ``min_votes`` of ``n_hashes`` MinHashes."""

    shingle_words: int
    length: int
    n_hashes: int
    min_votes: int

    def votes(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Return ranges of matching passage starts as ``(id, tag, page, start, end, source)``.

        Ranges are emitted for each ``source`` page that at least ``min_votes`` windows point to.
        Ranges with a null ``source`` count votes across all pages. No range crosses a page boundary.
        """
        n_windows = (
            2
            * self.n_hashes
            * total_text_bytes(texts)
            // (BYTES_PER_WORD * self.length)
        )
        key_exchange = Exchange.sized(
            texts.sparkSession, WINDOW_DTYPE, n_windows, _partition_by_key
        )
        doc_exchange = Exchange.sized(
            texts.sparkSession, POINTER_DTYPE, n_windows, _partition_by_document
        )
        pointer_rows = key_exchange.send_texts(texts, self._windows).mapInArrow(
            lambda batches: (
                batch
                for bucket in key_exchange.open(batches)
                for batch in _build_pointers(bucket)
            ),
            "key bigint, source bigint, pointers binary",
        )
        pointer_rows = workspace.keep(pointer_rows)
        deferred = pointer_rows.dropna(subset=["key", "pointers"]).drop("source")
        resolved = skew_join(
            deferred, pointer_rows.filter("source IS NOT NULL").drop("pointers"), "key"
        )
        pointers = doc_exchange.send(
            pointer_rows.filter("key IS NULL").unionByName(resolved), _unpack_pointers
        )
        return doc_exchange.receive(pointers, self._join_intervals)

    def _windows(self, batch: pa.RecordBatch) -> np.ndarray:
        shingles, offsets = (
            Texts.of(batch["text"]).lower().split().shingles(self.shingle_words)
        )
        # Shingle hashes are well mixed, so each odd multiplier gives a different permutation.
        multipliers = scramble(
            np.arange(1, self.n_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        hashes = multipliers[:, None] * shingles
        hash_indices, left, center, right = compact_windows(
            hashes, offsets, self.length
        )
        doc_indices = owners(offsets)[center]
        starts = np.maximum(left, center - self.length + 1)
        return make_entries(
            WINDOW_DTYPE,
            key=hashes[hash_indices, center],
            **{name: batch[name].to_numpy()[doc_indices] for name in DOC_KEY},
            start=starts - offsets[doc_indices],
            n_starts=np.minimum(center, right - self.length) + 1 - starts,
            function=hash_indices,
        )

    def _join_intervals(self, pointers: np.ndarray) -> pa.RecordBatch:
        """Find the ranges covered by at least ``min_votes`` intervals.

        The windows of one hash function are disjoint, so each overlapping interval is one vote.
        """
        doc_codes = _factorize(
            _factorize(pointers["id"]) << 32 | _factorize(pointers["tag"])
        )
        # Duplicate rows produce identical windows. Deduplicate them to avoid double-counting votes.
        window_keys = (
            doc_codes * self.n_hashes + pointers["function"]
        ) << 32 | pointers["start"]
        unique_indices = _first_occurrence_indices(_factorize(window_keys))
        pointers = pointers.take(unique_indices)
        doc_codes = doc_codes[unique_indices]
        span_batches = []
        bounds = pointers["start"], pointers["start"] + pointers["n_starts"]
        for group_codes in (
            doc_codes,
            _factorize(doc_codes << 32 | _factorize(pointers["key"])),
        ):
            groups, starts, ends = find_overlaps(group_codes, *bounds, self.min_votes)
            first_pages = starts // STARTS_PER_PAGE
            n_pages = (ends - 1) // STARTS_PER_PAGE - first_pages + 1
            matches = pointers.take(
                _first_occurrence_indices(group_codes)[groups].repeat(n_pages)
            )
            page_starts = concat_ranges(first_pages, n_pages) * STARTS_PER_PAGE
            spans = {
                **{name: matches[name] for name in DOC_KEY},
                "page": hash_page_keys(matches["id"], matches["tag"], page_starts),
                "start": np.maximum(starts.repeat(n_pages), page_starts),
                "end": np.minimum(ends.repeat(n_pages), page_starts + STARTS_PER_PAGE),
                "source": pa.array(
                    matches["key"], mask=np.full(len(matches), group_codes is doc_codes)
                ),
            }
            span_batches.append(pa.record_batch(spans))
        return pa.concat_batches(span_batches)


def _partition_by_key(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    partition_keys = windows["key"].copy()
    sorted_keys = np.sort(windows["key"])
    hot_keys = sorted_keys[WINDOWS_PER_KEY:][
        sorted_keys[WINDOWS_PER_KEY:] == sorted_keys[:-WINDOWS_PER_KEY]
    ]
    hot_indices = np.flatnonzero(pc.is_in(partition_keys, pa.array(hot_keys)))
    hot_indices = hot_indices[
        np.lexsort(
            [windows[name][hot_indices] for name in ("start", "tag", "id", "key")]
        )
    ]
    group_starts = np.flatnonzero(run_starts(partition_keys[hot_indices]))
    first_in_group = group_starts.repeat(np.diff(group_starts, append=len(hot_indices)))
    is_deferred = np.arange(len(hot_indices)) - first_in_group >= WINDOWS_PER_KEY
    windows["route"][hot_indices] = np.where(is_deferred, WAITING, AHEAD_OF_OTHERS)
    partition_keys[hot_indices[is_deferred]] += windows["id"][
        hot_indices[first_in_group[is_deferred]]
    ] ^ len(windows)
    return windows, partition_keys


def _partition_by_document(pointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pointers, pointers["id"] + pointers["tag"]


def _build_pointers(bucket: np.ndarray) -> Batches:
    """Yield the source pages of hot keys, resolved pointers, and deferred pointers with join keys."""
    deferred = bucket.compress(bucket["route"] == WAITING)
    deferred = deferred.take(np.argsort(deferred["key"]))
    windows = bucket.compress(bucket["route"] != WAITING)
    windows = windows.take(np.argsort(windows["key"]))
    is_first = run_starts(windows["key"])
    windows = windows.compress(~(is_first & np.roll(is_first, -1)))

    offsets = np.append(np.flatnonzero(run_starts(windows["key"])), len(windows))
    group_indices = owners(offsets)
    is_earliest = np.ones(len(windows), bool)
    earliest_location = []
    for name in (*DOC_KEY, "start"):
        in_earliest_doc = is_earliest
        values = np.where(is_earliest, windows[name], np.iinfo(windows[name].dtype).max)
        earliest_location.append(np.minimum.reduceat(values, offsets[:-1]))
        is_earliest = is_earliest & (values == earliest_location[-1][group_indices])
    sources = hash_page_keys(*earliest_location)
    is_hot_key = np.logical_or.reduceat(
        windows["route"] == AHEAD_OF_OTHERS, offsets[:-1]
    )
    is_shared = is_hot_key | np.logical_or.reduceat(~in_earliest_doc, offsets[:-1])
    hot_key_sources = [windows["key"][offsets[:-1]][is_hot_key], sources[is_hot_key]]
    yield pa.record_batch(
        [*hot_key_sources, pa.nulls(is_hot_key.sum(), pa.binary())], POINTER_COLUMNS
    )

    windows["key"] = sources[group_indices]
    yield _pack_pointers(windows.compress(is_shared[group_indices]), are_waiting=False)
    yield _pack_pointers(deferred, are_waiting=True)


def _pack_pointers(windows: np.ndarray, are_waiting: bool) -> pa.RecordBatch:
    is_first = run_starts(
        windows["key"] * are_waiting, np.arange(len(windows)) // WINDOWS_PER_ROW
    )
    offsets = np.append(np.flatnonzero(is_first), len(windows))
    pointers = Texts.of_numbers(
        windows[list(POINTER_DTYPE.names)].astype(POINTER_DTYPE), offsets
    ).column()
    nulls = pa.nulls(len(pointers), pa.int64())
    keys = windows["key"][is_first] if are_waiting else nulls
    return pa.record_batch([keys, nulls, pointers], POINTER_COLUMNS)


def _unpack_pointers(batches: Batches) -> Entries:
    for batch in batches:
        data, offsets = Texts.of(batch["pointers"])
        pointers = np.frombuffer(bytearray(data), POINTER_DTYPE)
        sources = batch["source"].take(owners(offsets // POINTER_DTYPE.itemsize))
        pointers["key"] = sources.fill_null(pa.array(pointers["key"]))
        yield pointers


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code from :func:`_factorize`."""
    return np.flatnonzero(run_starts(np.maximum.accumulate(codes)))
