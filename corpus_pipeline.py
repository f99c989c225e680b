"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return a subset of ``docs`` and preserve extra columns, regardless of their
names. Every stage reads texts of any length without truncation and returns an empty DataFrame for
empty input.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rankweave.llm.exact_dedup import drop_exact_duplicates
from rankweave.llm.jaccard_join import JaccardJoin
from rankweave.llm.mixing import Mixture
from rankweave.llm.packing import pack_documents
from rankweave.llm.quality_rules import drop_low_quality
from rankweave.llm.queries import (
    DEFAULT_MIXTURE_CONFIG,
    describe_pieces,
    load_vocabulary,
    read_corpus,
)
from rankweave.storage import new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null language or source forms its own group. Values
    exactly at a threshold pass, and duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace.

    Null text is treated as empty. The row with the smallest id is kept, with nulls sorted last.
    Ties on id, including duplicate rows, are broken by input order.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, by five-word shingle similarity.

    Null and empty texts never match. Documents are ordered by id with nulls last, and ties are
    broken by text hash. Duplicate rows are reduced to one.
    """
    return JaccardJoin().deduplicate(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target weights, using one epoch to avoid reintroducing duplicates.

    Null or empty text counts as one token, and a null language or source has weight 1. Duplicate
    rows tie in the seeded order and are selected together. The document that reaches a token
    budget is included in full.
    """
    n_tokens = load_vocabulary(spark).count()
    return Mixture.plan(
        docs, n_tokens, replace(DEFAULT_MIXTURE_CONFIG, max_epochs=1)
    ).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks, each with its token ids and its position in a packed sequence.

    Null or empty text yields only the end token id, and long texts span several sequences. Every
    row is packed, including those with null or duplicate ids. Ties are broken by a seeded order;
    other columns are ignored.
    """
    return describe_pieces(pack_documents(docs, load_vocabulary(spark)), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    output_dir = new_temp_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
