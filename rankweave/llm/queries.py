"""Predefined queries over a corpus stored as a directory of Parquet tables.

The tables are ``documents (doc_id, text, lang, source)``, ``labels (doc_id, quality)``,
``benchmark (item_id, text)`` and ``conversations (conv_id, turn, role, text)``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from rankweave.llm.bpe import BytePairCodec
from rankweave.llm.collocations import CollocationMiner
from rankweave.llm.exact_dedup import DuplicateIndex
from rankweave.llm.jaccard_join import JaccardJoin
from rankweave.llm.language_id import fit_languages, identify_languages
from rankweave.llm.lexical_search import LexicalSearch
from rankweave.llm.mixing import Mixture, MixtureConfig
from rankweave.llm.packing import pack_conversations, pack_documents
from rankweave.llm.pii import Pseudonymizer
from rankweave.llm.quality_classifier import fit_quality, score_quality
from rankweave.llm.quality_rules import evaluate_quality
from rankweave.llm.substring_dedup import PassageDedup
from rankweave.llm.suffix_dedup import remove_repeats
from rankweave.llm.tokens import Vocabulary
from rankweave.storage import new_temp_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2

# Spark redacts settings from its logs if their name contains "secret".
SURROGATE_KEY_SETTING = "spark.rankweave.surrogates.secret"
SURROGATE_KEY_VARIABLE = "RANKWEAVE_SURROGATE_KEY"

# The default mixture upweights a few curated sources relative to web data and downsamples English.
DEFAULT_MIXTURE_CONFIG = MixtureConfig(
    domains={
        **dict.fromkeys(["src1", "src2", "src3"], "books"),
        **dict.fromkeys(["src4", "src5", "src6", "src7", "src8"], "news"),
    },
    domain_weights={"web": 0.6, "news": 0.2, "books": 0.2},
    language_weights={"en": 3.0},
    source_weights={"src0": 4.0},
    corpus_share=0.7,
    max_epochs=2,
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the default vocabulary path in ``tokenizer_dir``, or in ``$TOKENIZER_DIR`` if unset."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def load_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the default vocabulary used for token counting and sequence packing."""
    return Vocabulary.load(spark, vocabulary_path(tokenizer_dir), END_ID)


def held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are excluded from training."""
    return expr("crc32(string(doc_id)) % 4 <=> 2").alias("held_out")


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have a non-null ``doc_id`` and are not :func:`held_out`."""
    return df.filter(col("doc_id").isNotNull() & ~held_out())


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the holdout set."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(filter_training_rows(docs)))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def remove_repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Deduplicate exact substrings and return each document's removal stats and output digest."""
    return remove_repeats(read_corpus(spark, data_dir), min_bytes).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def replace_personal_data(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace the PII and secrets in every document with surrogates.

    If ``key`` is omitted, it is read from :data:`SURROGATE_KEY_SETTING` or the environment. There
    is no default, because anyone who knows the key can verify guesses of the original values.
    """
    key = (
        key
        or spark.conf.get(SURROGATE_KEY_SETTING, None)
        or os.getenv(SURROGATE_KEY_VARIABLE)
    )
    if not key:
        raise ValueError(
            f"set a secret key in {SURROGATE_KEY_SETTING} or {SURROGATE_KEY_VARIABLE}"
        )
    pseudonymized = Pseudonymizer(key.encode()).replace(read_corpus(spark, data_dir))
    return pseudonymized.withColumn("n_entities", size("entities").cast("bigint"))


def group_near_copies(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Cluster near-duplicates linked by at least 75% Jaccard similarity of five-word shingles."""
    return JaccardJoin().groups(read_corpus(spark, data_dir), count_links)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics and check them against its language and source thresholds."""
    return evaluate_quality(read_corpus(spark, data_dir))


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    config: MixtureConfig = DEFAULT_MIXTURE_CONFIG,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, with the number of tokens selected."""
    n_tokens = load_vocabulary(spark, tokenizer_dir).count()
    return Mixture.plan(read_corpus(spark, data_dir), n_tokens, config).selection()


def predict_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's probability of high quality and whether it meets ``threshold``."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scored = score_quality(docs, fit_quality(docs, filter_training_rows(labels)))
    predicted = (col("score") >= threshold).cast("int")
    return scored.select("doc_id", held_out(), "score", predicted.alias("predicted"))


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens, returning one row per chunk."""
    vocabulary = load_vocabulary(spark, tokenizer_dir)
    return describe_pieces(pack_documents(read_corpus(spark, data_dir), vocabulary))


def pack_instructions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all conversations into sequences, with the loss applied only to assistant turns."""
    turns = read_corpus(spark, data_dir, "conversations")
    return pack_conversations(turns, load_vocabulary(spark, tokenizer_dir))


def describe_pieces(chunks: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return each chunk's position in its document and sequence, with a token id checksum."""
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "n_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        *extra_exprs,
    )


def remove_similar_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are near-duplicates of an earlier passage."""
    return PassageDedup().remove_passages(read_corpus(spark, data_dir))


def find_exact_copies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map every document to the canonical document of its exact-duplicate group.

    Runs that reuse ``out_dir`` are incremental and hash only the files added since the last run.
    """
    index_dir = out_dir or new_temp_path(spark, "exact-dedup")
    index = DuplicateIndex(spark, f"{data_dir}/documents.parquet", index_dir)
    return index.catch_up().report().drop("locator")


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.load(vocabulary_path(tokenizer_dir))
    return codec.round_trip(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def mine_collocations(
    spark: SparkSession, data_dir: str, top_k: int = 2000
) -> DataFrame:
    """Return each language's top two- to four-word collocations that occur at least 30 times."""
    return CollocationMiner().collocations(read_corpus(spark, data_dir), top_k)


def search_benchmark_items(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` matching documents per benchmark item to check for contamination."""
    items = read_corpus(spark, data_dir, "benchmark")
    return LexicalSearch().top_documents(items, read_corpus(spark, data_dir), k)


EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalized WINDOW copies AS (PARTITION BY text)"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(if(len(w) = 0, 0, greatest(len(w) - 4, 1))),
        lambda i: array_to_string(w[i + 1 : i + 5], ' '))) AS shingles
    FROM words
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached JOIN (SELECT doc_id, len(shingles) AS n_shingles FROM sets) USING (doc_id)
GROUP BY doc_id, n_shingles"""

COLLOCATIONS_SQL = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^.,;:!?\x0A-\x0D]+')) AS piece
        FROM documents)
), frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS w, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(
            range(len(w) - width + 1), lambda i: array_to_string(w[i + 1 : i + width], ' '))) phrase
        FROM pieces, range(1, 5) widths(width))
    GROUP BY lang, phrase HAVING f >= 30
), nested AS (
    SELECT lang, array_to_string(w[i : i + width - 1], ' ') AS phrase, max(f) AS most
    FROM frequent, range(1, 4) starts(i), range(2, 4) widths(width)
    WHERE width < len(w) AND i + width - 1 <= len(w) GROUP BY 1, 2
), cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(w[: k], ' ') AS head, array_to_string(w[k + 1 :], ' ') AS tail
    FROM frequent LEFT JOIN nested USING (lang, phrase), range(1, 4) places(k)
    WHERE k < len(w) AND 100 * coalesce(most, 0) < 80 * f
), scored AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r,
           (2000000::HUGEINT * a // (x.f + y.f))::BIGINT AS score
    FROM cuts c
    JOIN frequent x ON x.lang = c.lang AND x.phrase = head
    JOIN frequent y ON y.lang = c.lang AND y.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000"""

BEST_MATCHES_SQL = r"""
WITH terms AS MATERIALIZED (
    SELECT is_item, id, number, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, row_number() OVER () AS number, text FROM documents
        UNION ALL
        SELECT true, item_id, NULL, text FROM benchmark)
), postings AS MATERIALIZED (
    SELECT number, id AS doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY number) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY number, id, term
), corpus AS (
    SELECT count(DISTINCT number) AS n_docs, sum(tf) AS n_terms FROM postings
), impacts AS MATERIALIZED (
    SELECT number, doc_id, term, floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms))) AS impact
    FROM postings, corpus
), scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score
    FROM impacts JOIN (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) USING (term)
    GROUP BY item_id, number, doc_id HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10"""
