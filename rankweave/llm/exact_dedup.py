"""Exact deduplication with a stateful stream, using only DataFrame operations.

Texts are equal if they match after each run of ASCII whitespace is collapsed to one space.

1. A stream logs a fingerprint of every input row: its id, the SHA-256 of its text, and a
   *locator*, which is its file path and row index.
2. A second stream aggregates the fingerprints into RocksDB state. For each digest the state stores
   a count and the id and locator of the first document, the *representative* (column ``holder``).
   It stores no text and has no watermark, so a duplicate is detected however late it arrives.
3. Rows that share a digest are duplicate candidates. The report fetches their texts by locator and
   compares them byte for byte with the representative's, so a hash collision cannot merge different
   texts. Results are persisted, so a later report fetches only new candidates and those whose
   representative has changed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
)

from rankweave.llm.corpus import (
    Workspace,
    doc_id,
    bloom_filter_join,
    split_by_bloom_filter,
    row_as_struct,
    text_or_empty,
)
from rankweave.operators.joins import skew_join
from rankweave.session import DISK_STATE_SETTINGS, get_shuffle_partitions, with_settings
from rankweave.sources.tables import DEFAULT_BATCH_BYTES
from rankweave.sources.versions import VersionedFolder
from rankweave.storage import materialize, new_temp_path
from rankweave.streaming.job import StreamJob

# Matches any whitespace run except a single space, which is the common case and needs no change.
IRREGULAR_SPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"

HITS_PER_PART = 32
PARTS_PER_TASK = 8
# Prune the scan by file path when the texts to fetch span at most this many files.
MAX_NAMED_FILES = 1000

# The stream stops after catching up, so executors need not keep its state store loaded.
STATE_SETTINGS = DISK_STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true"
}


@dataclass(frozen=True)
class DuplicateIndex:
    """Incremental index of the texts in ``source``, a Parquet file or an append-only folder.

    The index is stored in ``folder`` and resumes from its checkpoint. Source files must not move,
    because locators reference them. The state is keyed by the first ``digest_chars`` hex digits of
    the digest; a shorter prefix means smaller state and more collisions, but the same result.
    """

    spark: SparkSession
    source: str
    folder: str
    digest_chars: int = 64
    batch_bytes: int = DEFAULT_BATCH_BYTES

    def catch_up(self) -> "DuplicateIndex":
        """Index the files added since the last call."""
        spark = with_settings(self.spark, STATE_SETTINGS)
        parent, slash, name = self.source.rstrip("/").rpartition("/")
        reader = spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)
        # A file stream needs a folder or a glob; the braces turn a single file into a glob.
        source_stream = reader.schema(self._rows().schema).parquet(
            f"{parent}{slash}{{{name}}}"
        )
        fingerprints = source_stream.select(
            doc_id(), _row_locator(), sha2(_normalized_text(), 256).alias("text_sha256")
        )
        writer = fingerprints.writeStream.option(
            "checkpointLocation", f"{self.folder}/_arrivals"
        )
        writer.trigger(availableNow=True).start(
            self._log_path, "parquet"
        ).awaitTermination()

        log_stream = reader.schema(fingerprints.schema).parquet(self._log_path)
        state = log_stream.groupBy(self._digest()).agg(
            *_representative_and_group_size()
        )
        StreamJob(state, self._updates, self._publish, "update").catch_up()
        return self

    def report(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, text_sha256, locator)`` per indexed row.

        Exactly one row is kept per distinct text: the one with the smallest id (nulls last), with
        ties broken by file order. Null text is treated as empty text.
        """
        schema = "doc_id bigint, locator struct<file: string, row: bigint>, text_sha256 string"
        fingerprints = self.spark.read.schema(schema).parquet(self._log_path)
        updates = (
            self._updates.read_appended("holders")
            .filter("group_size > 1")
            .groupBy("digest")
        )
        latest_aggs = F.min("holder").alias("holder"), F.max("group_size").alias(
            "group_size"
        )
        with Workspace(self.spark) as workspace:
            representatives = workspace.keep(updates.agg(*latest_aggs))
            candidates, unique_rows = split_by_bloom_filter(
                fingerprints.select("*", self._digest()), representatives, ["digest"]
            )
            assignments = workspace.keep(
                skew_join(candidates, representatives, "digest", "left")
            )
            verified = self._verified(assignments, workspace)
            return materialize(
                verified.unionByName(unique_rows, allowMissingColumns=True).selectExpr(
                    "doc_id",
                    "if(holder IS NULL, doc_id, holder.doc_id) AS keep_id",
                    "coalesce(group_size, 1L) AS group_size",
                    "holder IS NULL OR locator = holder.locator AS kept",
                    "text_sha256",
                    "locator",
                )
            )

    def checks(self) -> DataFrame:
        """Return ``(digest, locator, original, differs)`` for every comparison made by a report."""
        return self._checks.read_appended("checks")

    def _verified(self, assignments: DataFrame, workspace: Workspace) -> DataFrame:
        """Verify new candidates against their representative and regroup hash collisions by text."""
        candidates = assignments.filter("locator != holder.locator")
        candidates = candidates.selectExpr(
            "digest", "locator", "holder.locator AS original", "group_size"
        )
        if has_checks := self._checks.latest() is not None:
            candidates = workspace.keep(
                candidates.join(self.checks(), ["locator", "original"], "anti")
            )
        if not (has_checks and candidates.isEmpty()):
            self._checks.append({"checks": self._compared(candidates, workspace)})
        collisions = self.checks().filter("differs").select("digest")
        if collisions.isEmpty():
            return assignments
        collisions = workspace.keep(collisions.distinct())
        colliding_rows = workspace.keep(
            skew_join(assignments.drop("holder", "group_size"), collisions, "digest")
        )
        colliding_rows = workspace.keep(self._with_texts(colliding_rows))
        text_groups = colliding_rows.groupBy("text").agg(
            *_representative_and_group_size()
        )
        regrouped = colliding_rows.join(workspace.keep(text_groups), "text").select(
            assignments.columns
        )
        return assignments.join(collisions, "digest", "anti").unionByName(regrouped)

    def _compared(self, candidates: DataFrame, workspace: Workspace) -> DataFrame:
        """Compare texts, salting large groups and replicating the representative for each salt."""
        max_salts = PARTS_PER_TASK * get_shuffle_partitions(self.spark)
        salt_expr = f"pmod(hash(locator), least(ceil(group_size / {HITS_PER_PART}), {max_salts})) AS part"
        salted = candidates.selectExpr("digest", salt_expr, "locator", "original")
        representatives = salted.withColumn("locator", col("original")).distinct()
        texts = workspace.keep(
            self._with_texts(workspace.keep(salted.union(representatives)))
        )
        originals = texts.filter("locator = original").selectExpr(
            "digest", "part", "text AS due"
        )
        pairs = texts.filter("locator != original").join(originals, ["digest", "part"])
        return pairs.selectExpr(
            "digest", "locator", "original", "text != due AS differs"
        )

    def _with_texts(self, df: DataFrame) -> DataFrame:
        """Add the normalized source ``text`` to materialized rows by joining on their locator."""
        source_texts = self._rows().select(_row_locator(), "text")
        files = df.select("locator.file").distinct().take(MAX_NAMED_FILES + 1)
        if len(files) <= MAX_NAMED_FILES:
            source_texts = source_texts.filter(
                col("locator.file").isin([row.file for row in files])
            )
        return bloom_filter_join(source_texts, df, ["locator"]).withColumn(
            "text", _normalized_text()
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._updates.append({"holders": batch_df}, batch_id=batch_id)

    def _rows(self) -> DataFrame:
        # Any other column could shadow the file metadata that locators are built from.
        schema = self.spark.read.parquet(self.source).select("doc_id", "text").schema
        return self.spark.read.schema(schema).parquet(self.source)

    def _digest(self) -> Column:
        return substring("text_sha256", 1, self.digest_chars).alias("digest")

    @property
    def _log_path(self) -> str:
        return f"{self.folder}/sightings"

    @property
    def _updates(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/state")

    @property
    def _checks(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/checks")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that :meth:`DuplicateIndex.report` keeps for each text, with all columns.

    Locators reference files, so the rows are first staged in shared storage.
    """
    spark = docs.sparkSession
    folder = new_temp_path(spark, "exact-dedup")
    payload = row_as_struct().withField("text", lit("")).alias("row")
    docs.select(doc_id(), col("text").cast("string"), payload).write.parquet(
        f"{folder}/rows"
    )
    report = DuplicateIndex(spark, f"{folder}/rows", folder).catch_up().report()
    staged = spark.read.parquet(f"{folder}/rows")
    rows = staged.select(
        _row_locator(), col("row").withField("text", col("text")).alias("row")
    )
    duplicates = report.filter("NOT kept").select("locator")
    return bloom_filter_join(rows, duplicates, ["locator"], "anti").select("row.*")


def _normalized_text() -> Column:
    return regexp_replace(text_or_empty(), IRREGULAR_SPACE, " ").alias("text")


def _row_locator() -> Column:
    # Streaming reads format a path without a host as scheme:///, and batch reads as scheme:/.
    file = replace(col("_metadata.file_path"), lit(":///"), lit(":/"))
    return struct(file.alias("file"), col("_metadata.row_index").alias("row")).alias(
        "locator"
    )


def _representative_and_group_size() -> tuple[Column, Column]:
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "locator")
    return F.min(sort_key).alias("holder"), count("*").alias("group_size")
