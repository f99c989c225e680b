"""Shared operator utilities: document keys, text kernel execution and intermediate tables."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    md5,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from rankweave.jvm import broadcast_threshold, estimate_size_bytes, bind_to_session
from rankweave.llm.kernels.text import BLOCK_BYTES, Texts, block_slices
from rankweave.operators import joins
from rankweave.session import (
    SHUFFLE_CLEANUP_SETTING,
    get_shuffle_partitions,
    with_settings,
)
from rankweave.storage import Scratch

# Two non-null numeric columns that identify a document and define the corpus sort order.
DOC_KEY = ["id", "tag"]
MAX_DOC_ID = 2**63 - 1

# Eight keys per 64-bit word and four bits per key give a false positive rate of about 3%.
KEYS_PER_FILTER_WORD = 8
FILTER_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_key, {6 * n}) & 63))" for n in range(4)
)

TEXT_SESSION_SETTING = "spark.rankweave.textSession"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20
# By default, Parquet buffers thousands of rows at a time regardless of their size.
LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 4,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.block.size": 2**24,
    "parquet.enable.dictionary": False,
}


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> list[Column]:
    """Return the column expressions for :data:`DOC_KEY`."""
    tag = xxhash64(isnull("doc_id"), text_or_empty())
    return [coalesce(doc_id(), lit(MAX_DOC_ID)).alias("id"), tag.alias("tag")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, id, tag, text)``, bound to a text session for processing in Python."""
    return bind_to_text_session(docs.select(doc_id(), *doc_key(), text_or_empty()))


def row_as_struct() -> Column:
    """Wrap all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    The keys of the materialized ``lookup`` table are broadcast as a Bloom filter. If the filter is
    too large to broadcast, or ``lookup`` has more than half as many rows as ``df``, every row is
    treated as a possible match.
    """
    n_words = 1 + (n_keys := lookup.count()) // KEYS_PER_FILTER_WORD
    if not joins.fits_broadcast(n_words, 2) or 2 * n_keys > df.count():
        return df, df.limit(0)

    def add_key_hash(side: DataFrame) -> DataFrame:
        word_index = expr(f"pmod(shiftright(_key, 24), {n_words})")
        return side.withColumn("_key", xxhash64(*key)).withColumn("_word", word_index)

    bloom_filter = (
        add_key_hash(lookup)
        .groupBy("_word")
        .agg(expr(f"bit_or({FILTER_BITS}) AS _bits"))
    )
    probed = add_key_hash(df).join(broadcast(bloom_filter), "_word", "left")
    may_match = expr(f"(~coalesce(_bits, 0L) & ({FILTER_BITS})) = 0")
    return tuple(
        probed.filter(cond).drop("_key", "_word", "_bits")
        for cond in (may_match, ~may_match)
    )


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a materialized lookup table that matches few of its rows.

    Supports inner, left and anti joins.
    """
    if estimate_size_bytes(lookup) <= broadcast_threshold(lookup.sparkSession):
        return df.join(lookup, key, how)
    candidates, unmatched = split_by_bloom_filter(df, lookup, key)
    joined = candidates.join(lookup, key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def slot_bitmap(df: DataFrame, n_slots: int) -> np.ndarray:
    """Return a fixed-size packed bitmap with a bit set for each ``slot`` value in ``df``."""
    bitmap_bytes = df.groupBy(expr("slot DIV 8 AS place")).agg(
        expr("bit_or(shiftright(128, slot % 8)) AS bits")
    )
    bitmap = np.zeros(n_slots // 8, np.uint8)
    nonzero_bytes = bitmap_bytes.toArrow()
    bitmap[nonzero_bytes["place"].to_numpy()] = nonzero_bytes["bits"].to_numpy()
    return bitmap


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes. File size is a poor proxy, as duplicates compress well."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def choose_task_count(spark: SparkSession, n_groups: int) -> int:
    """Return the number of tasks to use for ``n_groups`` equally sized groups."""
    max_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(1, min(n_groups, max_tasks))


def group_key(*columns: Column | str) -> Column:
    """Build a fixed-width join key from nullable string columns."""
    return md5(to_json(array(*columns)))


def join_on_group_key(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized numeric table on :func:`group_key`: broadcast if small, else salted."""
    can_broadcast = joins.fits_broadcast(lookup.count(), len(lookup.columns) + 4)
    return joins.HotKeys(df, key).join(df, lookup, key, how, can_broadcast)


def text_session(spark: SparkSession, settings: dict | None = None) -> SparkSession:
    """Return a session clone that caps Arrow batches at a few megabytes, unless already configured.

    Spark's default batch size suits numeric rows. With documents, each task would hold several
    off-heap copies of a large batch. Results are unaffected and the caller's session is unchanged.
    """
    current_conf = spark.conf.getAll
    overrides = {TEXT_SESSION_SETTING: True} | (settings or {})
    target_conf = {ARROW_BATCH_SETTING: str(ARROW_BATCH_BYTES)} | current_conf
    target_conf |= {name: str(value).lower() for name, value in overrides.items()}
    return (
        spark
        if target_conf == current_conf
        else _get_or_clone_session(spark, frozenset(target_conf.items()))
    )


@lru_cache(maxsize=16)
def _get_or_clone_session(spark: SparkSession, settings: frozenset) -> SparkSession:
    """Return a session clone, cached because each session starts its own Python workers."""
    return with_settings(spark, dict(settings - spark.conf.getAll.items()))


def bind_to_text_session(
    df: DataFrame, large_rows: bool = False, settings: dict | None = None
) -> DataFrame:
    """Bind ``df`` to a :func:`text_session`. Set ``large_rows`` to buffer fewer Parquet rows."""
    overrides = (LARGE_ROW_SETTINGS if large_rows else {}) | (settings or {})
    return bind_to_session(df, text_session(df.sparkSession, overrides))


def apply_text_kernel(
    kernel: Callable[[Texts], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Return a column that applies ``kernel`` to ``text``, one block of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        blocks = (Texts.of(texts[rows]) for rows in block_slices(texts, block_bytes))
        return pa.concat_arrays([kernel(block) for block in blocks])

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(text_or_empty())


class Workspace(Scratch):
    """Scratch tables whose shuffle files are released as soon as the table is written.

    A multi-step job then only needs enough local disk for its largest step, not all steps combined.
    Fault tolerance is unaffected because later steps read the table from shared storage.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(text_session(spark))

    def keep(self, df: DataFrame) -> DataFrame:
        previous_setting = self.spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        self.spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
        try:
            return super().keep(bind_to_session(df, self.spark))
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
