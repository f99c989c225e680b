"""Contiguous row numbers and running totals, without moving a large group into one partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, spark_partition_id

from rankweave.functions.vectors import constant_array
from rankweave.operators.joins import HotKeys
from rankweave.session import estimate_task_count
from rankweave.storage import materialize

# monotonically_increasing_id() stores the row number within a partition in its lowest 33 bits.
ROW_COUNTER_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """Numbered rows, with the row count or total weight of each group."""

    rows: DataFrame
    totals: list[int]


def sort_with_tiebreaker(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort globally, allowing rows with equal sort keys to span multiple range partitions.

    Ties are broken by source partition id, which is stable across task retries.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(estimate_task_count(df), *keys, "_origin")
    return partitioned.drop("_origin").sortWithinPartitions(*keys)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    *,
    group: Column | None = None,
    num_groups: int = 1,
    weight: str | None = None,
) -> NumberedRows:
    """Add a zero-based row number within each group, or an exclusive running total of ``weight``.

    The rows are range-partitioned and checkpointed, so a large group spans many tasks. Only one
    subtotal per partition and group is collected, to convert local offsets to global ones.

    ``group`` must evaluate to an integer in ``[0, num_groups)``.
    """
    keyed = df.withColumn("_group", lit(0) if group is None else group.cast("int"))
    sorted_df = materialize(
        sort_with_tiebreaker(keyed, "_group", *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            f"monotonically_increasing_id() & {ROW_COUNTER_MASK} AS _row",
        )
    )

    row_weight = lit(1) if weight is None else col(weight)
    subtotals = sorted_df.groupBy("_part", "_group").agg(F.sum(row_weight)).collect()
    partition_totals = [0] * (1 + max((row["_part"] for row in subtotals), default=0))
    group_totals = [0] * num_groups
    for partition_id, group_id, subtotal in subtotals:
        partition_totals[partition_id] += subtotal
        group_totals[group_id] += subtotal

    if weight is None:
        local_offset = col("_row")
    else:
        local_offset = (
            F.sum(row_weight).over(Window.partitionBy("_part").orderBy("_row"))
            - row_weight
        )
    position = (
        local_offset
        + _cumulative_offset(partition_totals, "_part")
        - _cumulative_offset(group_totals, "_group")
    )
    return NumberedRows(
        sorted_df.select(*df.columns, position.alias(name)), group_totals
    )


def rank_within(
    df: DataFrame, key: str, order_by: Sequence[Column | str], name: str, hot: HotKeys
) -> DataFrame:
    """Number rows from 0 per non-null key, using a window, or range partitioning for hot keys."""
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
        - 1
    )
    hot_ids = [value for value in hot.values[key] if value is not None]
    if not hot_ids:
        return df.withColumn(name, row_number)
    df = materialize(df)
    group = array_position(constant_array(hot_ids, "bigint"), col(key)) - 1
    hot_ranked = number_rows(
        df.filter(hot.is_hot(key)), order_by, name, group=group, num_groups=len(hot_ids)
    )
    return (
        df.filter(~hot.is_hot(key))
        .withColumn(name, row_number)
        .unionByName(hot_ranked.rows)
    )


def _cumulative_offset(totals: list[int], index_col: str) -> Column:
    return constant_array(list(accumulate(totals, initial=0)), "bigint")[col(index_col)]
