"""Jobs that train on rating files, export factor matrices and evaluate the exports."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rankweave.errors import BadInputError
from rankweave.functions.vectors import seeded_vector
from rankweave.model import ITEMS, USERS, FactorModel
from rankweave.operators.evaluation import total_loss
from rankweave.operators.indexing import IdIndex
from rankweave.session import run_concurrently
from rankweave.sources.dense_csv import (
    DenseMatrix,
    read_as_columns,
    read_as_rows,
    write_as_columns,
    write_as_rows,
    write_loss_log,
    write_plain_file,
)
from rankweave.sources.plain_files import recover_pending_replacement, replacing
from rankweave.sources.rating_files import choose_reader, read_ratings
from rankweave.sources.versions import VersionedFolder
from rankweave.storage import Scratch, is_folder
from rankweave.training.config import TrainingConfig
from rankweave.training.factors import Factors, Loss
from rankweave.training.resumable import SavedRun, load_saved_config
from rankweave.training.sgd import fit, fit_with_losses


def factorize_files(
    spark: SparkSession,
    config: TrainingConfig,
    input_path: str,
    w_path: str,
    h_path: str,
    *,
    reader: str | None = None,
    strict: bool = False,
    ingest_path: str | None = None,
    loss_path: str | None = None,
    final_loss_only: bool = False,
    start_paths: tuple[str, str] | None = None,
    single_file: bool = False,
    run_path: str | None = None,
) -> Factors:
    """Read rating files, train, and export W and H.

    Args:
        reader: Input format. Inferred from ``input_path`` by default.
        strict: Fail on the first unreadable line or file instead of quarantining it.
        ingest_path: Output path for the parsed ratings and quarantined records. By default only
            the quarantined records are written, to ``<w_path>.quarantine``.
        loss_path: Optional output path for the per-epoch and final losses.
        final_loss_only: Compute only the final loss.
        start_paths: Dense W and H files to warm-start from instead of initializing randomly; see
            :func:`load_export`.
        single_file: Write plain files at the exact paths instead of versioned output with id maps.
        run_path: Checkpoint directory, updated after every epoch. After a crash, the same call
            resumes from the latest checkpoint and writes the same output as an uninterrupted run.
            ``start_paths`` is ignored on resume, so a model updated in place is never trained
            twice.
    """
    if w_path.rstrip("/") == h_path.rstrip("/"):
        raise ValueError("W and H need different paths")
    if single_file and (is_folder(spark, w_path) or is_folder(spark, h_path)):
        raise ValueError("a single file cannot take the place of a folder")
    if final_loss_only and loss_path is None:
        raise ValueError("the final loss needs a loss path")
    if run_path is not None:
        output_paths = filter(None, (w_path, h_path, ingest_path, loss_path))
        if run_path.rstrip("/") in {"", *(path.rstrip("/") for path in output_paths)}:
            raise ValueError("a saved run needs a folder of its own")
        if load_saved_config(spark, run_path):
            start_paths = None
    with Scratch(spark) as scratch:
        parsed = read_ratings(spark, input_path, reader, scratch)
        if strict:
            parsed.require_clean()
        tables = parsed.tables if ingest_path else {"quarantine": parsed.rejected}
        VersionedFolder(
            spark, ingest_path or f"{w_path.rstrip('/')}.quarantine"
        ).publish(tables)
        ratings = parsed.ratings
        every_epoch = not final_loss_only
        warm_start = (
            load_export(ratings, *start_paths, config.rank) if start_paths else None
        )
        if run_path is not None:
            run = SavedRun.begin(ratings, config, run_path, warm_start)
            factors = run.advance()
            losses = () if loss_path is None else run.losses(every_epoch)
        elif loss_path is None:
            factors = fit(ratings, config, warm_start)
        else:
            factors, *losses = fit_with_losses(
                ratings, config, warm_start, every_epoch=every_epoch
            )
    export_factors(factors, w_path, h_path, single_file)
    if loss_path is not None:
        export_losses(factors, *losses, loss_path, single_file)
    return factors


def export_losses(
    factors: Factors,
    per_epoch: Sequence[Loss],
    final: Loss,
    path: str,
    single_file: bool = False,
) -> None:
    """Write a run's losses to the loss log, keyed by rank; see :func:`write_loss_log`."""
    spark = factors.pieces.sparkSession
    epoch_losses = [loss.loss for loss in per_epoch]
    write_loss_log(spark, path, factors.rank, epoch_losses, final.loss, single_file)


def export_factors(
    factors: Factors, w_path: str, h_path: str, single_file: bool = False
) -> None:
    """Write W with one line per user and H with one line per factor, both in index order.

    Each matrix is published as a version with an id map or, if ``single_file`` is set, as one plain
    file at its exact path. Existing plain files are replaced only once both new ones are complete.
    """
    vectors = factors.vectors()
    spark = factors.pieces.sparkSession
    w = DenseMatrix(
        vectors.filter(f"side = '{USERS}'"), factors.grid.n_users, factors.rank
    )
    h = DenseMatrix(
        vectors.filter(f"side = '{ITEMS}'"), factors.grid.n_items, factors.rank
    )
    if not single_file:
        writers = partial(write_as_rows, w, w_path), partial(
            write_as_columns, h, h_path
        )
        run_concurrently(spark, *writers)
        return
    with replacing(spark, w_path, h_path) as (w_temp, h_temp):
        writers = partial(write_plain_file, w, w_temp), partial(
            write_plain_file, h, h_temp, True
        )
        run_concurrently(spark, *writers)


def get_initial_and_final_weights(factors: Factors, seed: int) -> DataFrame:
    """Return the initial and final value of every weight in a randomly initialized run."""
    return (
        factors.vectors()
        .withColumn("start", seeded_vector(seed, "side", "idx", factors.rank))
        .selectExpr("*", "posexplode(vec) AS (factor, weight)")
        .selectExpr(
            "side",
            "id",
            "idx",
            "factor",
            f"{factors.grid.num_blocks} AS num_blocks",
            "start[factor] AS start_weight",
            "weight",
        )
    )


def load_export(
    ratings: DataFrame, w_path: str, h_path: str, rank: int | None = None
) -> FactorModel:
    """Read dense W and H files and map them by position to the ratings' numerically sorted ids.

    Raises :class:`BadInputError` if the shapes are inconsistent with each other, the ratings or
    ``rank`` (if given). An export interrupted between its two renames is completed first.
    """
    spark = ratings.sparkSession
    recover_pending_replacement(spark, [w_path, h_path])
    w, h, index = run_concurrently(
        spark,
        lambda: read_as_rows(spark, w_path),
        lambda: read_as_columns(spark, h_path),
        lambda: IdIndex.of(ratings),
    )
    if (w.size, w.rank, h.size) != (index.n_users, h.rank, index.n_items):
        raise BadInputError(
            f"W is {w.size} by {w.rank} and H is {h.rank} by {h.size}, "
            f"but the ratings have {index.n_users} users and {index.n_items} items"
        )
    if rank and w.size and w.rank != rank:
        raise BadInputError(f"W and H have rank {w.rank}, not {rank}")

    def attach_ids(matrix: DenseMatrix, side: str, id_col: str) -> DataFrame:
        ids = index.ids.filter(f"side = '{side}'")
        return ids.join(matrix.vectors, "idx").selectExpr(f"id AS {id_col}", "vec")

    users = attach_ids(w, USERS, "user_id")
    items = attach_ids(h, ITEMS, "item_id")
    return FactorModel(users, items, rank or max(w.rank, 1))


def evaluate_export(ratings: DataFrame, w_path: str, h_path: str) -> DataFrame:
    """Return one row with the dimensions of exported W and H and their error on usable ratings."""
    model = load_export(ratings, w_path, h_path)
    return total_loss(ratings, model, reg_lambda=0.0).selectExpr(
        "n_users", "n_items", "n_scored AS n_ratings", "loss", "row_loss", "rmse"
    )


def describe_inputs(
    spark: SparkSession, base_dir: str, paths: Sequence[str], reader: str | None = None
) -> DataFrame:
    """Return the reader used and rating matrix statistics for each path under ``base_dir``."""

    def describe_input(path: str) -> DataFrame:
        reader_name = reader or choose_reader(path)
        return read_ratings(spark, f"{base_dir}/{path}", reader_name).ratings.select(
            lit(path).alias("input_path"),
            lit(reader_name).alias("reader"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("count(DISTINCT item_id) AS n_items"),
            expr("count(*) AS n_ratings"),
            expr("coalesce(sum(rating), 0) AS rating_sum"),
        )

    return reduce(DataFrame.unionByName, map(describe_input, paths))
