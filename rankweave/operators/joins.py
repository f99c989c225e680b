"""Skew-tolerant joins between a large fact table and per-id lookup tables.

Adaptive query execution splits skewed joins only for some plan shapes (not, for example, when the
lookup side comes directly from an aggregation), so hot keys are salted explicitly.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType

from rankweave.jvm import broadcast_threshold, estimate_size_bytes
from rankweave.kernels.arrays import group_into_lists
from rankweave.session import get_shuffle_partitions

BROADCAST_BYTES = 48 * 2**20
ROW_OVERHEAD_BYTES = 24

# Inputs up to this size cannot overload a task, regardless of skew.
ONE_TASK_BYTES = 2**20
# A key is hot if it reaches both this row count and this fraction of the average partition size.
HOT_KEY_ROWS = 25_000
HOT_KEY_SHARE = 0.25
SAMPLED_ROWS_PER_HOT_KEY = 50
SALTS_PER_PARTITION = 8
MAX_SALTS = 4096
SALT = "_salt"


def fits_broadcast(n_rows: int, values_per_row: int) -> bool:
    """Return whether a numeric table with a known row count is small enough to broadcast."""
    return n_rows * (ROW_OVERHEAD_BYTES + 8 * values_per_row) < BROADCAST_BYTES


def fits_sorted(n_rows: int, bytes_per_row: int) -> bool:
    """Return whether a table with a known row count is small enough for :func:`join_sorted`."""
    return n_rows * bytes_per_row < BROADCAST_BYTES


def join_sorted(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join to an all-integer lookup table with unique keys, using binary search.

    The lookup table must satisfy :func:`fits_sorted`. It is broadcast as sorted arrays with
    downcast values, which use much less memory than a hash table, so much larger lookup tables can
    be joined without shuffling the fact table.
    """
    schema = lookup.drop(key).schema
    table = lookup.filter(isnotnull(key)).toArrow().sort_by(key)
    arrays = [
        table[key].to_numpy(),
        *(_downcast_integers(table[name].to_numpy()) for name in schema.names),
    ]
    dtypes = [table[name].type for name in schema.names]
    broadcast_arrays = facts.sparkSession.sparkContext.broadcast(arrays)

    @arrow_udf(ArrayType(schema))
    def find_matches(column: pa.Array) -> pa.Array:
        keys, *values = broadcast_arrays.value
        probe_keys = column.fill_null(0).to_numpy()
        indices = np.searchsorted(keys, probe_keys)
        hits = np.flatnonzero(column.is_valid().to_numpy(False) & (indices < len(keys)))
        hits = hits[keys[indices[hits]] == probe_keys[hits]]
        columns = [
            pa.array(arr[indices[hits]]).cast(dtype)
            for arr, dtype in zip(values, dtypes)
        ]
        matched = pa.StructArray.from_arrays(columns, schema.names)
        return group_into_lists(matched, hits, len(column))

    return facts.select("*", inline(find_matches(key)))


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    max_magnitude = max(-int(values.min(initial=0)), int(values.max(initial=0)) + 1)
    return values.astype(np.min_scalar_type(-max_magnitude))


class HotKeys:
    """Detects and salts skewed keys, including null, in a fact table's id columns.

    Detection runs lazily, in one sampled pass over all the columns. Hot keys affect only
    partitioning, never results, so they can be reused for tables derived from the fact table.
    By definition, a column has at most four hot keys per shuffle partition.
    """

    def __init__(self, facts: DataFrame, *columns: str):
        self._keys = facts.select(*columns)

    @cached_property
    def values(self) -> dict[str, list[int | None]]:
        """The hot key values by column name."""
        hot_keys = {column: [] for column in self._keys.columns}
        if estimate_size_bytes(self._keys) > ONE_TASK_BYTES:
            fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
            sample = self._keys.sample(fraction, seed=0).unpivot([], None, "name", "id")
            counts = sample.groupBy("name", "id").count()
            n_sampled = counts.agg(F.sum("count")).scalar() / len(hot_keys)
            rows_per_task = n_sampled / get_shuffle_partitions(self._keys.sparkSession)
            threshold = greatest(
                rows_per_task * HOT_KEY_SHARE, lit(HOT_KEY_ROWS * fraction)
            )
            for row in counts.filter(col("count") >= threshold).collect():
                hot_keys[row["name"]].append(row["id"])
        return hot_keys

    def is_hot(self, column: str) -> Column:
        """Return a predicate matching rows whose key is hot or null."""
        hot_ids = [value for value in self.values[column] if value is not None]
        return isnull(column) | col(column).isin(hot_ids)

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str = "inner",
        small: bool = False,
    ) -> DataFrame:
        """Inner or left join the fact table to a lookup table with one row per key.

        The lookup table is broadcast if the caller marks it as ``small`` (:func:`fits_broadcast`),
        or by Spark if it is within the auto-broadcast threshold. Otherwise hot keys are salted.
        """
        if small:
            return facts.join(broadcast(lookup), key, how)
        if estimate_size_bytes(lookup) <= broadcast_threshold(lookup.sparkSession):
            return facts.join(lookup, key, how)
        return self.join_salted(self.salted(facts, key), lookup, key, how)

    def salted_key(self, key: str) -> list[str]:
        """Return the join key columns that partition :meth:`salted` rows evenly."""
        return [key, SALT] if self.values[key] else [key]

    def salted(self, facts: DataFrame, key: str) -> DataFrame:
        """Add a salt column if ``key`` has hot values. The salt is 0 unless the key is hot or null.

        The salt does not depend on row order, so a retried task sends rows to the same partitions.
        """
        if not self.values[key]:
            return facts
        salt_hash = F.hash(spark_partition_id(), *self.values)
        return facts.withColumn(SALT, pmod(salt_hash, self._n_salts(key)))

    def join_salted(
        self, salted_facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join :meth:`salted` rows to a lookup table, replicating its hot keys for every salt."""
        if self.values[key]:
            lookup = lookup.withColumn(
                SALT, explode(sequence(lit(0), self._n_salts(key) - 1))
            )
        return salted_facts.join(lookup, self.salted_key(key), how).drop(SALT)

    def _n_salts(self, key: str) -> Column:
        n_salts = min(
            SALTS_PER_PARTITION * get_shuffle_partitions(self._keys.sparkSession),
            MAX_SALTS,
        )
        return when(self.is_hot(key), n_salts).otherwise(1)


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys in ``rows`` and use them for a single :meth:`HotKeys.join`."""
    return HotKeys(rows, key).join(rows, lookup, key, how)


def join_users_and_items(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join user-item pairs to the user and item tables.

    Pass ``hot`` if the hot keys are already known, or cheaper to detect in an upstream table.
    """
    hot = hot or HotKeys(pairs, "user_id", "item_id")
    return hot.join(hot.join(pairs, users, "user_id", how), items, "item_id", how)
