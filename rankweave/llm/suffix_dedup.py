"""Remove every byte covered by a long substring that occurs earlier in the corpus.

A *window* is a suffix truncated to the minimum length. Equal windows are adjacent in a suffix
array, and all but the earliest are duplicates (Lee et al., "Deduplicating Training Data Makes
Language Models Better", ACL 2022). A single array over the corpus would not fit on one machine, so
it is built in partitions:

1. A window's *anchor* is the smallest hash among its short substrings. Equal windows have equal
   anchors, so anchors partition the array into buckets that can be sorted independently. Adjacent
   windows usually share an anchor and are shuffled together as a *segment*.
2. A segment with a unique anchor contains no duplicates. Only the other segments, the
   *candidates*, are extracted.
3. Deep-shallow sorting finds the first occurrence of every window in each bucket. A bucket is split
   only if its anchor is *hot*, that is, has too many segments for one sort.
4. The remaining windows of the candidate segments are removed from their documents.

Hashes are used only for partitioning and prefiltering. Equality is decided on the bytes, so the
result is exact. A text has roughly one segment per twenty bytes, so segments are shuffled in packed
form and Spark never handles one row per segment.
"""

from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rankweave.kernels.arrays import Batches, group_into_lists, split_by_keys
from rankweave.llm.corpus import (
    ARROW_BATCH_BYTES,
    DOC_KEY,
    Workspace,
    bloom_filter_join,
    select_keyed_texts,
    slot_bitmap,
    choose_task_count,
    total_text_bytes,
)
from rankweave.llm.exchange import (
    BYTES_PER_BUCKET,
    BYTES_PER_FLUSH,
    Entries,
    Exchange,
    make_entries,
    is_duplicated,
    shuffle_duplicate_entries,
)
from rankweave.llm.kernels.deep_shallow import suffix_ranks
from rankweave.llm.kernels.runs import (
    gather_tables_by_bytes,
    merge_spans,
    owners,
    concat_ranges,
    run_starts,
    scramble,
    slices_by_size,
)
from rankweave.llm.kernels.text import (
    Texts,
    eight_byte_words,
    split_batches_by_text_size,
    remove_spans,
)
from rankweave.storage import materialize

MAX_ANCHOR_BYTES = 32
WINDOWS_PER_CHUNK = 2**15
# In periodic text the same anchor recurs; its segments are merged up to about this many windows.
JOINED_WINDOWS = 128
SEGMENTS_PER_SORT = 12_000
# Hot anchors are tracked in a bitmap. A false positive only sends an anchor down the slower path.
HOT_SLOTS = 2**22
SAMPLES_PER_HOT_ANCHOR = 100

SEGMENT_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("id", "i8"),
        ("tag", "i8"),
        ("start", "i4"),
        ("n_windows", "i4"),
        ("periodic", "?"),
        ("repeated", "?"),
    ]
)
RUN_DTYPE = np.dtype(
    [("id", "i8"), ("tag", "i8"), ("start", "i4"), ("n_windows", "i4"), ("beaten", "?")]
)
EXTRACTED_SEGMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["key", *DOC_KEY], pa.int64())
    | {
        "start": pa.int32(),
        "periodic": pa.bool_(),
        "hot": pa.bool_(),
        "text": pa.binary(),
    }
)
FIRST_OCCURRENCES_SCHEMA = (
    "id bigint, tag bigint, start int, n_windows int, unsettled binary"
)
SPANS_SCHEMA = "spans array<struct<start: bigint, end: bigint>>"
RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, {SPANS_SCHEMA}, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, segments_per_sort: int = SEGMENTS_PER_SORT
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)``.

    A byte is removed if it is covered by a substring of ``min_bytes`` that also starts earlier, in
    an earlier document or in the same one. Substrings never cross documents, may overlap, and are
    matched against the original input. ``spans`` holds the maximal removed byte spans and ``kept``
    the remaining bytes, as binary because a span may end inside a character. Nothing is removed
    from null or short texts. Duplicate rows count as one document, so neither precedes the other.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    n_segments = (
        2 * total_text_bytes(texts) // (min_bytes - _anchor_bytes(min_bytes) + 2)
    )
    doc_exchange = _exchange_by_document(texts.sparkSession, SEGMENT_DTYPE, n_segments)
    emit_segments = partial(_build_segments, width=min_bytes)
    duplicate_entries = shuffle_duplicate_entries(
        texts, SEGMENT_DTYPE, n_segments, emit_segments, doc_exchange
    )

    def find_spans(batches: Batches) -> Batches:
        return (_find_duplicate_spans(batch, min_bytes) for batch in batches)

    def remove_duplicates(batches: Batches) -> Batches:
        return map(_remove_duplicate_spans, split_batches_by_text_size(batches))

    with Workspace(docs.sparkSession) as workspace:
        candidates = workspace.keep(
            doc_exchange.receive(
                duplicate_entries, partial(_pack_entries, name="suspects")
            )
        )
        first_runs = workspace.keep(
            _find_first_windows_by_anchor(
                texts, candidates, min_bytes, segments_per_sort
            )
        )
        superseded_runs = workspace.keep(
            _beaten(first_runs.filter("unsettled IS NOT NULL"), min_bytes)
        )
        candidates_with_runs = candidates.join(
            _group_runs_by_document(first_runs, superseded_runs), DOC_KEY, "left"
        )
        spans = candidates_with_runs.mapInArrow(
            find_spans, f"id bigint, tag bigint, {SPANS_SCHEMA}"
        )
        spans = materialize(workspace.keep(spans.filter("size(spans) > 0")))
    return bloom_filter_join(texts, spans, DOC_KEY, "left").mapInArrow(
        remove_duplicates, RESULT_SCHEMA
    )


def _exchange_by_document(
    spark: SparkSession, entry_type: np.dtype, n_entries: int
) -> Exchange:
    return Exchange.sized(
        spark, entry_type, n_entries, lambda x: (x, x["id"] ^ x["tag"])
    )


def _drop_doc_key_fields(entry_type: np.dtype) -> np.dtype:
    return np.dtype([field for field in entry_type.descr if field[0] not in DOC_KEY])


def _pack_entries(entries: np.ndarray, name: str) -> pa.RecordBatch:
    """Return one row per document, with its distinct entries packed into one binary value."""
    entries = entries.take(
        np.lexsort([entries[field] for field in ("start", *DOC_KEY)])
    )
    entries = entries.compress(
        run_starts(*(entries[field] for field in entries.dtype.names))
    )
    doc_starts = np.flatnonzero(run_starts(*(entries[field] for field in DOC_KEY)))
    payload_type = _drop_doc_key_fields(entries.dtype)
    values = Texts.of_numbers(
        entries[list(payload_type.names)].astype(payload_type),
        np.append(doc_starts, len(entries)),
    )
    return pa.record_batch(
        {key: entries[key][doc_starts] for key in DOC_KEY} | {name: values.column()}
    )


def _unpack_entries(
    column: pa.Array, entry_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column built by :func:`_pack_entries` into its entries and their row indices."""
    (data, offsets), payload_type = Texts.of(column), _drop_doc_key_fields(entry_type)
    return np.frombuffer(data, payload_type), owners(offsets // payload_type.itemsize)


def _find_first_windows_by_anchor(
    texts: DataFrame, candidates: DataFrame, width: int, segments_per_sort: int
) -> DataFrame:
    """Extract the candidate segments and find the first occurrence of each window per anchor."""
    n_candidates = total_text_bytes(candidates.selectExpr("suspects AS text"))
    n_candidates //= _drop_doc_key_fields(SEGMENT_DTYPE).itemsize
    n_tasks = choose_task_count(texts.sparkSession, n_candidates // segments_per_sort)
    n_parts = n_tasks * (1 + n_candidates * 2 * width // (n_tasks * BYTES_PER_BUCKET))
    hot_bitmap = _build_hot_anchor_bitmap(candidates, segments_per_sort)

    def extract_and_partition(batches: Batches) -> Batches:
        for segments in gather_tables_by_bytes(
            _extract_candidate_segments(batches, width, hot_bitmap), BYTES_PER_FLUSH
        ):
            yield _partition_segments(segments, width, n_parts)

    def find_first_occurrences(batches: Batches) -> Batches:
        for _, runs in groupby(split_by_keys(batches, "part"), key=lambda run: run[0]):
            values = (value.as_py() for _, rows in runs for value in rows["segments"])
            partition = pa.Table.from_batches(
                pa.ipc.read_record_batch(x, EXTRACTED_SEGMENTS_SCHEMA) for x in values
            )
            partition = _sort_segments(partition)
            can_split = (
                run_starts(partition["key"].to_numpy()) | partition["hot"].to_numpy()
            )
            split_points = np.append(np.flatnonzero(can_split), len(partition))
            for chunk in slices_by_size(np.diff(split_points), segments_per_sort):
                yield _find_first_windows(
                    partition[split_points[chunk.start] : split_points[chunk.stop]],
                    width,
                )

    candidate_texts = bloom_filter_join(texts, candidates, DOC_KEY).select(
        *DOC_KEY, "text", "suspects"
    )
    shuffled = candidate_texts.mapInArrow(
        extract_and_partition, "part int, segments binary"
    ).repartitionById(n_tasks, "part")
    return shuffled.sortWithinPartitions("part").mapInArrow(
        find_first_occurrences, FIRST_OCCURRENCES_SCHEMA
    )


def _build_hot_anchor_bitmap(
    candidates: DataFrame, segments_per_sort: int
) -> np.ndarray:
    """Build a bitmap of the anchors with too many segments for one sort.

    The bitmap is estimated from a sample. It affects only performance, not the result.
    """
    sample_fraction = min(1.0, SAMPLES_PER_HOT_ANCHOR / segments_per_sort)

    def sample_keys(batches: Batches) -> Batches:
        rng = np.random.default_rng(0)
        for batch in batches:
            keys = _unpack_entries(batch["suspects"], SEGMENT_DTYPE)[0]["key"]
            yield pa.record_batch(
                {"key": keys[rng.random(len(keys)) < sample_fraction]}
            )

    counts = (
        candidates.select("suspects")
        .mapInArrow(sample_keys, "key bigint")
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter(col("count") > sample_fraction * segments_per_sort)
    return slot_bitmap(
        hot_keys.selectExpr(f"int(pmod(key, {HOT_SLOTS})) AS slot"), HOT_SLOTS
    )


def _extract_candidate_segments(
    batches: Batches, width: int, hot_bitmap: np.ndarray
) -> Batches:
    """Yield the segments in ``suspects`` with their bytes, as :data:`EXTRACTED_SEGMENTS_SCHEMA`."""
    is_hot = np.unpackbits(hot_bitmap).view(bool)
    for block in split_batches_by_text_size(batches):
        data, offsets = Texts.of(block["text"])
        candidates, rows = _unpack_entries(block["suspects"], SEGMENT_DTYPE)
        keys = candidates["key"]
        starts = offsets[rows] + candidates["start"]
        bounds = np.stack([starts, starts + candidates["n_windows"] + width - 1])
        positions = (
            *(block[name].to_numpy()[rows] for name in DOC_KEY),
            candidates["start"],
        )
        columns = keys, *positions, candidates["periodic"], is_hot[keys % HOT_SLOTS]
        for chunk in slices_by_size(bounds[1] - bounds[0], ARROW_BATCH_BYTES):
            segment_texts = [
                data[start:end] for start, end in zip(*bounds[:, chunk].tolist())
            ]
            yield pa.record_batch(
                [*(x[chunk] for x in columns), segment_texts],
                schema=EXTRACTED_SEGMENTS_SCHEMA,
            )


def _partition_segments(segments: pa.Table, width: int, n_parts: int) -> pa.RecordBatch:
    """Pack segments into one row per partition, keyed by anchor or, for hot anchors, by content.

    Identical hot segments are deduplicated to the earliest before the shuffle, so a very common
    passage does not skew a partition.
    """
    is_hot = segments["hot"].to_numpy()
    cold = segments.filter(~is_hot)
    hot = _sort_segments(segments.filter(is_hot))
    partition_keys = cold["key"].to_numpy().astype(np.uint64)
    if len(hot):
        hot = hot.take(_first_index_per_rank(_rank_segments(hot)[-1]))
        data, offsets = Texts.of(hot["text"].combine_chunks())
        first_hashes, last_hashes = (
            _window_hashes(data, x, width) for x in (offsets[:-1], offsets[1:] - width)
        )
        partition_keys = np.concatenate(
            [partition_keys, scramble(first_hashes) + last_hashes]
        )
    partition_ids = (scramble(partition_keys) % np.uint64(n_parts)).astype(np.int32)
    # Segments with the same anchor are similar, so they compress well when adjacent.
    order = np.lexsort([partition_keys, partition_ids])
    (sorted_batch,) = (
        pa.concat_tables([cold, hot]).combine_chunks().take(order).to_batches()
    )
    partition_starts = np.flatnonzero(run_starts(partition_ids[order]))
    packed = [
        sorted_batch[a:b].serialize().to_pybytes()
        for a, b in pairwise([*partition_starts, len(order)])
    ]
    return pa.record_batch(
        {"part": partition_ids[order[partition_starts]], "segments": packed}
    )


def _group_runs_by_document(
    first_runs: DataFrame, superseded_runs: DataFrame
) -> DataFrame:
    """Pack each document's first and superseded window runs as :data:`RUN_DTYPE` entries."""

    def to_entries(batches: Batches) -> Entries:
        for batch in batches:
            columns = [
                batch[name].to_numpy(zero_copy_only=False) for name in RUN_DTYPE.names
            ]
            yield np.rec.fromarrays(columns, RUN_DTYPE)

    runs = first_runs.drop("unsettled").withColumn("beaten", lit(False))
    runs = runs.unionByName(superseded_runs.withColumn("beaten", lit(True)))
    exchange = _exchange_by_document(runs.sparkSession, RUN_DTYPE, runs.count())
    return exchange.receive(
        exchange.send(runs, to_entries), partial(_pack_entries, name="runs")
    )


def _beaten(unsettled: DataFrame, width: int) -> DataFrame:
    """Return the windows that occur first in one part of a split bucket, but not globally.

    The bucket of a hot anchor is too large for one sort. The first occurrences from its parts are
    therefore sorted again, bucketed by a hash of the whole window.
    """
    position_fields = [*DOC_KEY, "start"]
    window_type = np.dtype(
        [
            ("key", "u8"),
            *((name, "i8") for name in position_fields),
            ("bytes", "u1", width),
        ]
    )

    def emit_windows(block: pa.RecordBatch) -> np.ndarray:
        (data, offsets), counts = Texts.of(block["text"]), block["n_windows"].to_numpy()
        starts = concat_ranges(offsets[:-1], counts)
        return make_entries(
            window_type,
            key=_window_hashes(data, starts, width),
            **{name: np.repeat(block[name].to_numpy(), counts) for name in DOC_KEY},
            start=concat_ranges(block["start"].to_numpy(), counts),
            bytes=sliding_window_view(np.frombuffer(data, np.uint8), width)[starts],
        )

    def find_duplicates(windows: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort([windows[name] for name in reversed(position_fields)])
        order = order[run_starts(*(windows[name][order] for name in position_fields))]
        lengths = np.full(len(order), width)
        data = windows["bytes"].tobytes()
        ranks = suffix_ranks(data, order * width, lengths, windows["key"][order])
        duplicate_indices = np.delete(order, _first_index_per_rank(ranks))
        columns = {name: windows[name][duplicate_indices] for name in position_fields}
        return pa.record_batch(
            columns | {"n_windows": np.ones(len(duplicate_indices), np.int64)}
        )

    def reduce_bucket(windows: np.ndarray) -> pa.RecordBatch:
        return find_duplicates(windows.compress(is_duplicated(windows["key"])))

    n_windows = unsettled.agg(F.sum("n_windows")).first()[0] or 0
    exchange = Exchange.sized(
        unsettled.sparkSession, window_type, n_windows, lambda w: (w, w["key"])
    )
    runs = unsettled.withColumnRenamed("unsettled", "text")
    return exchange.receive(
        exchange.send_texts(runs, emit_windows, [*position_fields, "n_windows"]),
        reduce_bucket,
    )


def _anchor_bytes(width: int) -> int:
    return max(size for size in (8, 16, MAX_ANCHOR_BYTES) if size <= max(8, width // 2))


def _find_anchors(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchor at each."""
    size = 8
    hashes = eight_byte_words(data)[: len(data) - 7]
    while size < _anchor_bytes(width):
        mixed = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15)
        hashes = (mixed ^ (mixed >> np.uint64(29))) + hashes[size:]
        size = 2 * size
    hashes = scramble(hashes)
    position_mask = np.uint64(2 ** (WINDOWS_PER_CHUNK + width).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    n_covered, hashes_per_window = 1, width - size + 1
    while n_covered < hashes_per_window:
        shift = min(n_covered, hashes_per_window - n_covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        n_covered = n_covered + shift
    change_points = np.flatnonzero(run_starts(minima))
    return change_points, hashes[minima[change_points] & position_mask]


def _build_segments(block: pa.RecordBatch, width: int) -> np.ndarray:
    """Build :data:`SEGMENT_DTYPE` entries that cover each window in a block exactly once."""
    data, offsets = Texts.of(block["text"])
    window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    if (window_ends == offsets[:-1]).all():
        return np.zeros(0, SEGMENT_DTYPE)
    chunk_starts = range(0, len(data) - width + 1, WINDOWS_PER_CHUNK)
    chunk_anchors = [
        _find_anchors(data[start : start + WINDOWS_PER_CHUNK + width - 1], width)
        for start in chunk_starts
    ]
    change_points = np.concatenate(
        [start + points for start, (points, _) in zip(chunk_starts, chunk_anchors)]
    )
    anchors = np.concatenate([anchors for _, anchors in chunk_anchors])

    bounds = np.sort(np.concatenate([change_points, offsets, window_ends]))
    bounds = bounds[run_starts(bounds)]
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_document = bounds[:-1] < window_ends[rows]
    buffer_starts, lengths, rows = (
        bounds[:-1][in_document],
        np.diff(bounds)[in_document],
        rows[in_document],
    )
    keys = anchors[np.searchsorted(change_points, buffer_starts, "right") - 1]
    starts = buffer_starts - offsets[rows]

    group_starts = np.flatnonzero(run_starts(rows, keys, starts // JOINED_WINDOWS))
    is_periodic = np.diff(group_starts, append=len(keys)) > 1
    return make_entries(
        SEGMENT_DTYPE,
        key=keys[group_starts],
        **{name: block[name].to_numpy()[rows[group_starts]] for name in DOC_KEY},
        start=starts[group_starts],
        n_windows=np.add.reduceat(lengths, group_starts),
        periodic=is_periodic,
        repeated=is_periodic,
    )


def _window_hashes(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    words = eight_byte_words(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes += words[offset:].take(starts)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _sort_segments(segments: pa.Table) -> pa.Table:
    return segments.combine_chunks().sort_by(
        [(x, "ascending") for x in ("key", *DOC_KEY, "start")]
    )


def _rank_segments(segments: pa.Table) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the bytes, bucket ids and ranks of segments, which must be sorted by anchor.

    Identical segments share a rank.
    """
    data, offsets = texts = Texts.of(segments["text"].combine_chunks())
    lengths = np.diff(offsets)
    buckets = np.cumsum(run_starts(segments["key"].to_numpy()))
    group_keys = buckets * (lengths.max() + 1) + lengths
    return texts, buckets, suffix_ranks(data, offsets[:-1], lengths, group_keys)


def _find_first_windows(segments: pa.Table, width: int) -> pa.RecordBatch:
    """Return the runs of windows that occur first in their bucket, given sorted segments.

    Whole segments are sorted first, which deduplicates the interior of long repeats at the cost of
    one suffix per segment. Remaining windows with a unique hash need no sorting. A hot bucket may
    be split across several sorts, so its runs keep their bytes for a second pass.
    """
    (data, offsets), buckets, ranks = _rank_segments(segments)
    distinct_rows = _first_index_per_rank(ranks)
    needs_check = np.bincount(buckets[distinct_rows])[buckets[distinct_rows]] > 1
    needs_check |= (
        np.bincount(ranks, segments["periodic"].to_numpy())[ranks[distinct_rows]] > 0
    )

    n_windows = np.diff(offsets) - width + 1
    singleton_rows = distinct_rows[~needs_check]
    rows_to_check = distinct_rows[needs_check]
    rows, starts = np.repeat(rows_to_check, n_windows[rows_to_check]), concat_ranges(
        offsets[rows_to_check], n_windows[rows_to_check]
    )
    is_first = ~is_duplicated(_window_hashes(data, starts, width))
    hash_matches = np.flatnonzero(~is_first)
    ranks = suffix_ranks(
        data,
        starts[hash_matches],
        np.full(len(hash_matches), width),
        buckets[rows[hash_matches]],
    )
    is_first[hash_matches[_first_index_per_rank(ranks)]] = True
    first_indices = np.flatnonzero(is_first)
    run_offsets = np.flatnonzero(
        run_starts(starts[first_indices] - np.arange(len(first_indices)))
    )

    rows = np.concatenate([singleton_rows, rows[first_indices[run_offsets]]])
    starts = np.concatenate(
        [offsets[singleton_rows], starts[first_indices[run_offsets]]]
    )
    counts = np.concatenate(
        [n_windows[singleton_rows], np.diff(run_offsets, append=len(first_indices))]
    )
    hot_run_bytes = np.full(len(rows), None, object)
    for run in np.flatnonzero(segments["hot"].to_numpy()[rows]):
        hot_run_bytes[run] = data[starts[run] : starts[run] + counts[run] + width - 1]
    return pa.record_batch(
        {
            **{name: segments[name].to_numpy()[rows] for name in DOC_KEY},
            "start": (
                segments["start"].to_numpy()[rows] + starts - offsets[rows]
            ).astype(np.int32),
            "n_windows": counts.astype(np.int32),
            "unsettled": pa.array(hot_run_bytes, pa.binary()),
        }
    )


def _first_index_per_rank(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the first element of each rank, in ascending index order."""
    indices = np.arange(len(ranks))
    first_by_rank = np.full(len(ranks), len(ranks))
    np.minimum.at(first_by_rank, ranks, indices)
    return np.flatnonzero(first_by_rank[ranks] == indices)


def _find_duplicate_spans(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return, per document, the byte spans of candidate windows that are not first occurrences."""

    def merge_window_ranges(
        entries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = (rows << 32) + entries["start"]
        return merge_spans(starts, starts + entries["n_windows"])

    candidate_ranges = merge_window_ranges(
        *_unpack_entries(batch["suspects"], SEGMENT_DTYPE)
    )
    runs, rows = _unpack_entries(batch["runs"], RUN_DTYPE)
    first_ranges, superseded_ranges = (
        merge_window_ranges(runs[x], rows[x]) for x in (~runs["beaten"], runs["beaten"])
    )
    # First occurrences lie within the candidate ranges, so the sorted boundaries alternate between
    # the start and the end of a duplicate range.
    bounds = np.sort(np.concatenate([*candidate_ranges, *first_ranges]))
    duplicate_ranges = bounds.reshape(-1, 2)[bounds[::2] < bounds[1::2]].T
    range_starts, range_ends = np.hstack([duplicate_ranges, superseded_ranges])
    starts, ends = merge_spans(range_starts, range_ends + width - 1)
    spans = pa.StructArray.from_arrays([starts % 2**32, ends % 2**32], ["start", "end"])
    spans = group_into_lists(spans, starts >> 32, len(batch))
    return batch.select(DOC_KEY).append_column("spans", spans)


def _remove_duplicate_spans(block: pa.RecordBatch) -> pa.RecordBatch:
    """Remove ``spans`` from each text. ``spans`` is null for texts without duplicates."""
    texts = Texts.of(block["text"])
    spans = block["spans"].flatten()
    counts = block["spans"].value_lengths().fill_null(0).to_numpy()
    span_lists = group_into_lists(
        spans, np.repeat(np.arange(len(block)), counts), len(block)
    )
    starts, ends = (field.to_pylist() for field in spans.flatten())
    row_bounds = pairwise(span_lists.offsets.to_pylist())
    output_texts = [
        remove_spans(text, starts[a:b], ends[a:b])
        for text, (a, b) in zip(texts.each(), row_bounds)
    ]
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "spans": span_lists,
            "kept": pa.array(output_texts, pa.binary()),
        }
    )
