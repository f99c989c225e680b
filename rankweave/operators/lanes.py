"""Item-to-user-to-item update steps that avoid shuffling user vectors.

With joins and aggregations, each task shuffles one row of partial sums for every item it sees.
Task and item counts grow with the input, until there is nearly one shuffled row per rating. This
module instead buckets users into a few *lanes*, so each item is shuffled to and from each lane
once. The lane count is capped to keep the shuffle volume a fixed fraction of the rating count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from rankweave.functions.vectors import build_factor_array
from rankweave.kernels import lanes as kernel
from rankweave.kernels.lanes import Step
from rankweave.session import with_settings
from rankweave.sources.buckets import BucketLayout

# Up to this many ratings, the aggregation is too cheap to justify bucketing into lanes.
SMALL_INPUT_RATINGS = 2**20
# Minimum ratio of ratings per lane to items in the catalog.
RATINGS_PER_ITEM = 16
# Per-task memory limits: total item values, and ratings of a single user.
MAX_ITEM_VALUES = 2**26
MAX_USER_RATINGS = 2**21
# Joins justify their shuffle cost if they increase parallelism by more than this factor.
MIN_GAIN_FACTOR = 4

BUNDLE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}
LANE_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 8,
    "spark.sql.adaptive.enabled": False,
}


def plan_lanes(n_ratings: int, n_items: int, step: Step, n_cores: int) -> int | None:
    """Return the number of lanes, or None if there are too few ratings or too many items."""
    if (
        n_ratings <= SMALL_INPUT_RATINGS
        or n_items * (step.width + step.n_terms) > MAX_ITEM_VALUES
    ):
        return None
    n_lanes = min(n_cores, n_ratings // (RATINGS_PER_ITEM * n_items))
    return n_lanes if n_lanes * MIN_GAIN_FACTOR >= n_cores else None


@dataclass(frozen=True)
class UserLanes:
    """Ratings bucketed into lanes by user. Methods take one ``(item_id, vec)`` row per rated item.

    Results are bound to a session with ``LANE_SETTINGS`` and should be materialized as is.
    """

    lanes: BucketLayout
    bundles: DataFrame
    step: Step
    n_items: int

    @classmethod
    def write(
        cls,
        rating_dfs: list[DataFrame],
        n_lanes: int,
        step: Step,
        n_items: int,
        path: str,
    ) -> UserLanes:
        """Write ratings to lanes. Inputs must be partitioned, sorted and disjoint by user."""
        layout = BucketLayout.by(
            with_settings(rating_dfs[0].sparkSession, LANE_SETTINGS), "lane", n_lanes
        )
        packed = (
            df.mapInArrow(kernel.pack_bundles, kernel.PACKED_SCHEMA)
            for df in rating_dfs
        )
        lane_id = expr(f"int(pmod(xxhash64(records), {n_lanes}))")
        bucketed = reduce(DataFrame.union, packed).withColumn("lane", lane_id)
        layout.write(bucketed, path, "kind", **BUNDLE_OPTIONS)
        bundles = layout.read(path, f"{kernel.PACKED_SCHEMA}, lane int", "kind")
        return cls(layout, bundles, step, n_items)

    def users(self, items: DataFrame) -> DataFrame:
        """Return ``(user_id, vec)``: the user vectors computed by the step."""
        return self._run(kernel.solve_users, items).toDF("user_id", "vec")

    def item_sums(self, items: DataFrame) -> DataFrame:
        """Return ``(item_id, sums)``: each item's terms, summed over its :meth:`users` vectors."""
        # Each lane emits one row per item, so map-side aggregation would not reduce the shuffle.
        partials = (
            self._run(kernel.sum_for_items, items)
            .toDF("item_id", "vec")
            .repartition("item_id")
        )
        sums = build_factor_array("sum(vec[{f}])", self.step.n_terms)
        return partials.groupBy("item_id").agg(sums.alias("sums"))

    def _run(self, kernel_fn: Callable, items: DataFrame) -> DataFrame:
        pack = partial(kernel.pack_values, width=self.step.width)
        packed = items.select("item_id", "vec").mapInArrow(pack, kernel.PACKED_SCHEMA)
        lane_ids = explode(sequence(lit(0), lit(self.lanes.size - 1)))
        rows = self.lanes.lead(packed.withColumn("lane", lane_ids), self.bundles)
        run_kernel = partial(kernel_fn, step=self.step, n_items=self.n_items)
        return rows.mapInArrow(run_kernel, kernel.RESULT_SCHEMA)
