"""Linear blending of factor models and baseline offsets.

The *predictors* for a user-item pair are the global mean rating, the item and user offsets, and
each model's prediction. The blend is a linear combination of them. Its coefficients are fitted in
a single pass over holdout ratings, so a model is not rewarded for overfitting its training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, lit

from rankweave.functions.vectors import dot
from rankweave.model import SIDES, FactorModel, select_side
from rankweave.operators.joins import HotKeys, join_users_and_items
from rankweave.operators.ratings import mean_rating
from rankweave.session import create_small_dataframe
from rankweave.sources.versions import VersionedFolder
from rankweave.storage import materialize
from rankweave.training.least_squares import fit_offsets, normal_matrices, normal_sums

BASE_PREDICTORS = ["mean", "item_offset", "user_offset"]


class Member(NamedTuple):
    """A model in a blend.

    When a user or item vector is missing, it predicts the mean if ``falls_back_to_mean``, else 0.
    """

    name: str
    model: FactorModel
    falls_back_to_mean: bool = True


@dataclass(frozen=True)
class Blend:
    """A linear blend: the mean, ``(side, id, bias)`` offsets and one coefficient per predictor."""

    members: Sequence[Member]
    mean: float
    offsets: DataFrame
    coefficients: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        members: Sequence[Member],
        train_ratings: DataFrame,
        holdout_ratings: DataFrame,
        damping: float = 3.0,
        reg_lambda: float = 0.1,
    ) -> Blend:
        """Fit the offsets on usable ``train_ratings`` and the coefficients on ``holdout_ratings``.

        The coefficients are fitted by ridge regression with L2 penalty ``reg_lambda``, so they are
        all 0 if the holdout set is empty.
        """
        if reg_lambda <= 0:
            raise ValueError(
                "reg_lambda must be positive, or equal predictors have no solution"
            )
        offsets = materialize(
            fit_offsets(train_ratings, 1, damping).drop("global_mean")
        )
        blend = cls(members, mean_rating(train_ratings), offsets)
        n_coefs = len(blend.predictors)
        sums = normal_sums([f"predictors[{i}]" for i in range(n_coefs)])
        products, moments = blend._with_predictors(holdout_ratings).agg(*sums).first()
        if None in moments:
            return replace(blend, coefficients=[0.0] * n_coefs)
        lhs = normal_matrices(np.array([products]), n_coefs)[0] + reg_lambda * np.eye(
            n_coefs
        )
        return replace(blend, coefficients=np.linalg.solve(lhs, moments).tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str, members: Sequence[Member]) -> Blend:
        """Load the latest blend at ``path``. ``members`` must be the models it was fitted with."""
        version = VersionedFolder(spark, path).current()
        blend = cls(members, version.read("mean").first()[0], version.read("offsets"))
        stored = dict(version.read("coefficients").collect())
        if stored.keys() != set(blend.predictors):
            raise ValueError(
                f"the blend in {path} has the predictors {', '.join(sorted(stored))}"
            )
        return replace(blend, coefficients=[stored[name] for name in blend.predictors])

    @property
    def predictors(self) -> list[str]:
        """The predictor names, in coefficient order."""
        return [*BASE_PREDICTORS, *(member.name for member in self.members)]

    def save(self, path: str) -> None:
        """Publish the ``coefficients``, ``mean`` and ``offsets`` tables to ``path``."""
        spark = self.offsets.sparkSession
        rows = zip(self.predictors, self.coefficients)
        tables = {
            "coefficients": create_small_dataframe(
                spark, rows, "predictor string, coefficient double"
            ),
            "mean": create_small_dataframe(spark, [(self.mean,)], "mean double"),
            "offsets": self.offsets,
        }
        VersionedFolder(spark, path).publish(tables)

    def predict(self, pairs: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Add an unclipped ``prediction`` column to ``pairs``. Missing offsets default to 0."""
        df = self._with_predictors(pairs, hot_keys).withColumn(
            "weights", lit(self.coefficients)
        )
        prediction = dot("predictors", "weights", len(self.coefficients))
        return df.select(*pairs.columns, prediction.alias("prediction"))

    def _with_predictors(
        self, pairs: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add the ``predictors`` array column.

        Offsets and vectors are merged by id first, so ``pairs`` is joined only twice.
        """
        lookups = [
            select_side(self.offsets, side, f"bias AS {side}_bias") for side in SIDES
        ]
        predictions = []
        for i, (_, model, falls_back_to_mean) in enumerate(self.members):
            vector_cols = [f"{side}{i}" for side in SIDES]
            lookups = [
                lookup.join(
                    vectors.withColumnRenamed("vec", name), lookup.columns[0], "full"
                )
                for lookup, vectors, name in zip(
                    lookups, (model.users, model.items), vector_cols
                )
            ]
            dot_product = dot(*vector_cols, model.rank)
            predictions.append(
                coalesce(dot_product, lit(self.mean * falls_back_to_mean))
            )
        offsets = (expr(f"coalesce({side}_bias, 0D)") for side in reversed(SIDES))
        joined = join_users_and_items(pairs, *lookups, "left", hot_keys)
        return joined.withColumn(
            "predictors", array(lit(self.mean), *offsets, *predictions)
        )
