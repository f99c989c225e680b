"""Read and write factor matrices as dense, headerless CSV for exchange with other tools.

W has one line per user. H has one line per factor and one column per item. An export is a version
containing an ``ids(idx, id)`` table and a ``matrix`` folder, whose part files form the CSV when
concatenated in name order. A line of H spans the whole item catalog and may not fit in one Spark
row, so very long lines are split across files and read back value by value. Single-file output is
produced by writing part files and then concatenating them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from rankweave.errors import BadInputError
from rankweave.functions.numbers import (
    format_values,
    parse_decimal,
    parse_decimals,
    trim_sql,
)
from rankweave.functions.vectors import all_finite, is_finite
from rankweave.operators.numbering import number_rows
from rankweave.session import get_shuffle_partitions
from rankweave.sources.lines import SPLIT, scan_text, with_row_ids
from rankweave.sources.plain_files import joining, replacing
from rankweave.sources.versions import Version, VersionedFolder
from rankweave.storage import materialize, write_small_file

VALUES_PER_FILE = 2**19
MIN_VALUES_PER_FILE = 2**15
# Spark pads part numbers to five digits, so only this many files sort correctly by name.
MAX_FILES = 100_000


@dataclass(frozen=True)
class DenseMatrix:
    """Matrix W or H as ``vectors(idx, vec)`` with ``idx < size``. Exports also require ``id``."""

    vectors: DataFrame
    size: int
    rank: int

    @classmethod
    def in_id_order(cls, vectors: DataFrame, rank: int) -> DenseMatrix:
        """Build a matrix from ``(id, vec)`` rows, assigning indices in ascending id order."""
        indexed_df, (size,) = number_rows(vectors.toDF("id", "vec"), ["id"], "idx")
        return cls(indexed_df, size, rank)


def write_as_rows(matrix: DenseMatrix, path: str, single_file: bool = False) -> Version:
    """Export one line per vector, superseding any previous export at ``path``."""
    return _export_matrix(matrix, path, single_file, transposed=False)


def write_as_columns(
    matrix: DenseMatrix, path: str, single_file: bool = False
) -> Version:
    """Export one column per vector, superseding any previous export at ``path``."""
    return _export_matrix(matrix, path, single_file, transposed=True)


def write_plain_file(
    matrix: DenseMatrix, location: str, transposed: bool = False
) -> None:
    """Write only the CSV, as a single new file at exactly ``location``."""
    with joining(matrix.vectors.sparkSession, location) as folder:
        _write_parts(matrix, folder, transposed)


def read_as_rows(spark: SparkSession, path: str) -> DenseMatrix:
    """Read an export or any CSV with one vector per line, retaining the ``line_text`` column."""
    lines = scan_text(spark.read, _resolve_csv_path(spark, path))
    non_blank_lines = lines.filter(f"{trim_sql('line_text')} != ''")
    parsed_df = non_blank_lines.withColumn(
        "vec", parse_decimals("split(line_text, ',')")
    )
    indexed_df, size = _add_row_numbers(parsed_df, "idx")
    min_width, max_width, n_invalid = indexed_df.select(
        expr("min(size(vec))"), expr("max(size(vec))"), count_if(~all_finite("vec"))
    ).first()
    _validate_matrix(path, n_invalid, ragged=min_width != max_width)
    return DenseMatrix(
        indexed_df.select("idx", "line_text", "vec"), size, max_width or 0
    )


def read_as_columns(spark: SparkSession, path: str) -> DenseMatrix:
    """Read an export or any CSV with one vector per column."""
    values = (
        scan_text(spark.read, _resolve_csv_path(spark, path), separator=",")
        .selectExpr("*", "split(line_text, char(10)) AS parts")
        .selectExpr("*", "posexplode(parts) AS (part, text)")
        .filter(f"part = 0 OR {trim_sql('text')} != ''")
        .withColumn("weight", parse_decimal("text"))
        .selectExpr(*SPLIT, "weight", "part < size(parts) - 1 AS ends_line")
    )
    cells, n_values = _add_row_numbers(values, "place")
    size = (
        cells.selectExpr("min(place) FILTER (WHERE ends_line) + 1").first()[0]
        or n_values
    )
    width = max(size, 1)
    n_misaligned_line_ends, n_invalid = cells.select(
        expr(
            f"count_if(place < {n_values - 1} AND ends_line != ((place + 1) % {width} = 0))"
        ),
        count_if(~is_finite("weight")),
    ).first()
    _validate_matrix(
        path, n_invalid, ragged=n_misaligned_line_ends > 0 or n_values % width > 0
    )
    vectors = cells.groupBy(expr(f"place % {width} AS idx")).agg(
        expr("sort_array(collect_list(struct(place, weight))).weight AS vec")
    )
    return DenseMatrix(vectors, size, n_values // width)


def read_exported_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``(idx, id)`` mapping of the export at ``path``."""
    return VersionedFolder(spark, path).current().read("ids")


def write_loss_log(
    spark: SparkSession,
    path: str,
    rank: int,
    epoch_losses: Sequence[float],
    final_loss: float,
    plain: bool = False,
) -> None:
    """Publish ``<rank>factors.txt`` with one ``epoch,loss`` line per epoch, then the final loss.

    If ``plain`` is true, write the file directly under ``path`` instead of in a new version.
    """
    lines = [
        *(f"{epoch},{loss}" for epoch, loss in enumerate(epoch_losses)),
        str(final_loss),
    ]
    name = f"{rank}factors.txt"
    text = "\n".join(lines)
    if plain:
        with replacing(spark, f"{path}/{name}") as (staging_path,):
            write_small_file(spark, staging_path, text)
        return
    with VersionedFolder(spark, path).draft(rank=rank) as version:
        write_small_file(spark, version.location(name), text)


def _export_matrix(
    matrix: DenseMatrix, path: str, single_file: bool, transposed: bool
) -> Version:
    n_lines, n_columns = (
        (matrix.rank, matrix.size) if transposed else (matrix.size, matrix.rank)
    )
    folder = VersionedFolder(matrix.vectors.sparkSession, path)
    with folder.draft(lines=n_lines, columns=n_columns) as version:
        if single_file:
            write_plain_file(
                matrix, version.location("matrix/part-00000.csv"), transposed
            )
        else:
            _write_parts(matrix, version.location("matrix"), transposed)
        version.write("ids", matrix.vectors.select("idx", "id"))
    return version


def _write_parts(matrix: DenseMatrix, folder: str, transposed: bool) -> None:
    (_write_columns if transposed else _write_rows)(matrix, folder)


def _write_rows(matrix: DenseMatrix, folder: str) -> None:
    n_values = matrix.size * matrix.rank
    parallelism = min(
        get_shuffle_partitions(matrix.vectors.sparkSession),
        n_values // MIN_VALUES_PER_FILE,
    )
    n_files = min(MAX_FILES, max(1, parallelism, math.ceil(n_values / VALUES_PER_FILE)))
    lines_per_file = max(1, math.ceil(matrix.size / n_files))
    lines = matrix.vectors.repartitionById(
        n_files, expr(f"int(idx DIV {lines_per_file})")
    )
    _append_values(lines.sortWithinPartitions("idx"), "vec", folder, "\n")


def _write_columns(matrix: DenseMatrix, folder: str) -> None:
    chunk_size = max(
        VALUES_PER_FILE, math.ceil(matrix.size / (MAX_FILES // matrix.rank))
    )
    chunks_per_line = max(1, math.ceil(matrix.size / chunk_size))
    cells = matrix.vectors.selectExpr(
        "idx", "posexplode(vec) AS (line, weight)"
    ).selectExpr(
        f"int(line * {chunks_per_line} + idx DIV {chunk_size}) AS stretch",
        "idx",
        "weight",
    )
    is_last_chunk = expr(f"stretch % {chunks_per_line} = {chunks_per_line - 1}")
    n_files = chunks_per_line * matrix.rank
    last_chunks = (
        cells.filter(is_last_chunk)
        .repartitionById(n_files, "stretch")
        .groupBy("stretch")
        .agg(expr("sort_array(collect_list(struct(idx, weight))).weight AS weights"))
    )
    _append_values(last_chunks, "weights", folder, "\n")
    if chunks_per_line > 1:
        leading_cells = cells.filter(~is_last_chunk).repartitionById(n_files, "stretch")
        _append_values(
            leading_cells.sortWithinPartitions("idx"), "array(weight)", folder, ","
        )


def _append_values(
    rows: DataFrame, array_expr: str, folder: str, terminator: str
) -> None:
    """Write each partition's arrays to a part file named by partition number."""
    # Use a delimiter that never occurs in the data so the writer does not quote text with commas.
    writer = rows.select(format_values(array_expr)).write
    writer.csv(folder, mode="append", sep="\t", lineSep=terminator)


def _add_row_numbers(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Number rows from 0 in file name order using per-split counts, and also return the total."""
    rows = materialize(with_row_ids(df))
    splits = rows.groupBy(SPLIT).agg(
        expr("min(row_id) AS first_row"), expr("count(*) AS size")
    )
    offsets, (n_rows,) = number_rows(splits, SPLIT, "n_before", weight="size")
    row_number = expr("row_id - first_row + n_before")
    return rows.join(offsets, SPLIT).withColumn(name, row_number), n_rows


def _resolve_csv_path(spark: SparkSession, path: str) -> str:
    export = VersionedFolder(spark, path).latest()
    return export.location("matrix") if export else path


def _validate_matrix(path: str, n_invalid: int, ragged: bool) -> None:
    if n_invalid:
        raise BadInputError(f"{path} holds values that are not finite numbers")
    if ragged:
        raise BadInputError(f"the lines of {path} differ in length")
