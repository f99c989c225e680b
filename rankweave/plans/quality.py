"""Data quality checks for the raw inputs and the served model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rankweave.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from rankweave.operators.factors import audit_vectors
from rankweave.operators.ratings import status_summary, usable_ratings, with_status
from rankweave.plans.inputs import (
    SERVED_RANK,
    VIEWS,
    load_ratings,
    load_stored_model,
    output_path,
    publish_table,
)
from rankweave.sources.lines import split_texts
from rankweave.sources.rating_files import audit_item_files, parse_csv
from rankweave.sources.tables import read_table
from rankweave.sources.versions import VersionedFolder
from rankweave.storage import materialize


def validate_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the rating log into the tables ``ratings`` and ``quarantine``; count rows by status."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    invalid_ratings = with_status(raw_ratings).filter("status != 'usable'")
    folder = VersionedFolder(spark, output_path(spark, out_dir))
    folder.publish(
        {"ratings": usable_ratings(raw_ratings), "quarantine": invalid_ratings}
    )
    return status_summary(raw_ratings)


RATING_STATUS_SQL = """
SELECT CASE WHEN user_id IS NULL THEN 'null_user' WHEN item_id IS NULL THEN 'null_item'
            WHEN rating IS NULL THEN 'null_rating' WHEN NOT isfinite(rating) THEN 'not_finite'
            ELSE 'usable' END AS status,
       count(*) AS n_rows,
       count(*) - count(DISTINCT (user_id, item_id, rating, rated_at)) AS n_repeats
FROM ratings GROUP BY status
"""


def validate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed rating CSV lines with their file name, line number and rejection reason."""
    return parse_csv(read_table(spark, data_dir, "rating_lines")).rejected


INVALID_LINES_SQL = f"""
WITH fields AS (
    SELECT *, list_transform(split(line_text, ','), lambda x: trim(x, ' \t\r')) AS f
    FROM rating_lines WHERE trim(line_text, ' \t\r') != ''
)
SELECT file_name, line_no, line_text, CASE
    WHEN len(f) < 3 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(f[1], '{INTEGER_PATTERN}')
        OR try_cast(f[1] AS BIGINT) IS NULL THEN 'bad_user'
    WHEN NOT regexp_full_match(f[2], '{INTEGER_PATTERN}')
        OR try_cast(f[2] AS BIGINT) IS NULL THEN 'bad_item'
    WHEN NOT regexp_full_match(f[3], '{DECIMAL_PATTERN}')
        OR isfinite(try_cast(f[3] AS DOUBLE)) IS NOT TRUE THEN 'bad_rating' END AS reason
FROM fields WHERE reason IS NOT NULL
"""


def validate_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item file's parse status, item id, and valid and invalid line counts."""
    return audit_item_files(split_texts(read_table(spark, data_dir, "item_files")))


ITEM_FILE_STATUS_SQL = f"""
WITH files AS (
    SELECT file_name, list_filter(
        list_transform(split(coalesce(file_text, ''), chr(10)), lambda x: trim(x, ' \t\r')),
        lambda x: x != '') AS lines
    FROM item_files
), checked AS (
    SELECT file_name, len(lines) - 1 AS n_lines, try_cast(lines[1][:-2] AS BIGINT) AS item, CASE
        WHEN len(lines) = 0 THEN 'empty'
        WHEN lines[1] NOT LIKE '%:' THEN 'no_header'
        WHEN len(list_filter(lines, lambda x: x LIKE '%:')) > 1 THEN 'many_headers'
        WHEN NOT regexp_full_match(lines[1], '{INTEGER_PATTERN}:') OR item IS NULL THEN 'bad_item'
        ELSE 'ok' END AS status,
        len(list_filter(
            list_transform(lines[2:], lambda x: [trim(y, ' \t\r') FOR y IN split(x, ',')]),
            lambda f: regexp_full_match(f[1], '{INTEGER_PATTERN}')
                AND try_cast(f[1] AS BIGINT) IS NOT NULL
                AND regexp_full_match(f[2], '{DECIMAL_PATTERN}')
                AND isfinite(try_cast(f[2] AS DOUBLE)))) AS good
    FROM files
)
SELECT file_name, status, if(status = 'ok', item, NULL) AS item_id,
       if(status = 'ok', good, NULL) AS n_good, if(status = 'ok', n_lines - good, NULL) AS n_bad,
       if(status = 'ok', count(*) OVER (PARTITION BY status, item), NULL) AS n_item_files
FROM checked
"""


def validate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = SERVED_RANK,
) -> DataFrame:
    """Count invalid, missing and unrated vectors, and the ratings affected, by status.

    Ids whose status is not ``ok`` are published to the ``faults`` table.
    """
    stored_model = load_stored_model(spark, data_dir, rank)
    audited = materialize(audit_vectors(stored_model, load_ratings(spark, data_dir)))
    publish_table(audited.filter("status != 'ok'"), "faults", out_dir)
    return audited.groupBy("side", "status").agg(
        expr("count(*) AS n_ids"), expr("sum(n_ratings) AS n_ratings")
    )


VECTOR_STATUS_SQL = f"""{VIEWS}
SELECT side, CASE
    WHEN stored.id IS NULL THEN 'missing' WHEN vec IS NULL THEN 'null_vector'
    WHEN len(vec) != 8 THEN 'wrong_length'
    WHEN len(list_filter(vec, lambda x: isfinite(x))) != 8 THEN 'not_finite'
    WHEN len(list_filter(vec, lambda x: x = 0)) = 8 THEN 'all_zero'
    WHEN idx IS NULL THEN 'unrated' ELSE 'ok' END AS status,
    count(*) AS n_ids, coalesce(sum(n_ratings), 0)::BIGINT AS n_ratings
FROM stored FULL JOIN id_index USING (side, id) GROUP BY ALL
"""
