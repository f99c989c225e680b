"""Tests for encoding IDs as matrix indices when there are too many for a broadcast hash join."""

from rankweave.operators import joins
from rankweave.operators.indexing import IdIndex
from rankweave.session import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows


def test_encoding_avoids_shuffle_when_index_exceeds_broadcast_limit(
    spark, monkeypatch, configure, capsys
):
    user_expr = f"id % 200 * {2**53 + 1} - 7 AS user_id"
    item_expr = "if(id < 300, 0, id % 150) AS item_id"
    ratings = spark.range(600).selectExpr(user_expr, item_expr, "id % 5 * 1D AS rating")
    unmatched_rows = [
        (None, 0, 1.0),
        (-7, None, 1.0),
        (-8, 0, 1.0),
        (-7, 150, 1.0),
        (-6, 1, 1.0),
    ]
    input_df = ratings.union(
        create_small_dataframe(
            spark, unmatched_rows, "u bigint, t bigint, rating double"
        )
    )
    index = IdIndex.of(ratings)
    expected = collect_rows(index.encode(input_df))

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    (encoded_df := index.encode(input_df)).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert len(expected) == 600
    assert_same_rows(encoded_df, expected, tolerance=0)
