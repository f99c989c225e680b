"""Test blending and explanation behavior that the reference SQL does not cover."""

import numpy as np
import pytest

from rankweave.plans import solvers
from rankweave.plans.inputs import load_served_model, load_start_model
from rankweave.session import create_small_dataframe
from rankweave.training import explanation
from rankweave.training.blending import Blend, Member
from tests.compare import assert_same_rows, collect_rows


def test_saved_blend_reloads_and_scores_new_pairs(spark, small_dir, out):
    predictions = solvers.blend_models(spark, small_dir, out)
    members = [
        Member(
            "start_model", load_start_model(spark, small_dir), falls_back_to_mean=False
        ),
        Member("served_model", load_served_model(spark, small_dir)),
    ]
    blend = Blend.load(spark, out, members)
    assert_same_rows(
        blend.predict(predictions.drop("prediction")), collect_rows(predictions)
    )
    cold_start_df = create_small_dataframe(
        spark, [(None, None)], "user_id bigint, item_id bigint"
    )
    fallback = blend.mean * (blend.coefficients[0] + blend.coefficients[-1])
    assert_same_rows(blend.predict(cold_start_df), [(None, None, fallback)])
    with pytest.raises(ValueError, match="served_model"):
        Blend.load(spark, out, members[:1])


def test_explain_does_not_materialize_vectors_or_ratings_of_unrequested_users(
    spark, monkeypatch
):
    captured = []
    materialize = explanation.materialize
    monkeypatch.setattr(
        explanation,
        "materialize",
        lambda df: captured.append(materialize(df)) or captured[-1],
    )
    ratings = spark.range(400).selectExpr(
        "id DIV 4 AS user_id", "id % 7 AS item_id", "3D rating"
    )
    items = spark.range(7).selectExpr("id AS item_id", "array(1D, id) AS vec")
    pairs = create_small_dataframe(
        spark, [(5, 1), (6, 2), (6, 9), (999, 1)], "user_id bigint, item_id bigint"
    )
    explanations = explanation.explain(pairs, ratings, items, 2, 3, 0.1)
    assert sorted(row[:3] for row in collect_rows(explanations)) == [
        (*pair, rank) for pair in [(5, 1), (6, 2)] for rank in (1, 2, 3)
    ]
    assert all("vec" not in df.columns and df.count() <= 8 for df in captured)
