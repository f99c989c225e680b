"""Append-only mappings from ids to matrix indices. An index never changes once assigned."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rankweave.model import USERS
from rankweave.operators.indexing import assign_id_indices
from rankweave.sources.keyed_table import KeyedTable
from rankweave.sources.versions import Version, VersionedFolder

ID_MAP_TABLE = "ids"


def append_ids(folder: VersionedFolder, ids: DataFrame, **info) -> Version:
    """Assign the next indices, in id order, to the new ids among distinct ``(side, id)`` rows.

    Each call is a batch, numbered from 0. Appended rows record that number in ``batch_no``.
    """
    latest = folder.latest()
    previous_info = (
        latest.info if latest else {"n_users": 0, "n_items": 0, "n_batches": 0}
    )
    new_ids = ids.select("side", "id")
    if latest:
        new_ids = new_ids.join(read_id_maps(folder), ["side", "id"], "left_anti")
    indexed_df, (n_new_users, n_new_items) = assign_id_indices(new_ids)
    offset = when(col("side") == USERS, previous_info["n_users"]).otherwise(
        previous_info["n_items"]
    )
    new_mappings = indexed_df.select(
        "side",
        "id",
        lit(previous_info["n_batches"]).cast("bigint").alias("batch_no"),
        (col("idx") + offset).alias("idx"),
    )
    return KeyedTable(folder, ID_MAP_TABLE).upsert(
        new_mappings,
        n_users=previous_info["n_users"] + n_new_users,
        n_items=previous_info["n_items"] + n_new_items,
        n_batches=previous_info["n_batches"] + 1,
        **info,
    )


def read_id_maps(folder: VersionedFolder) -> DataFrame:
    """Read the user and item mappings as ``(side, id, batch_no, idx)``."""
    return KeyedTable(folder, ID_MAP_TABLE).read()
