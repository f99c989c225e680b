"""Tests for training cost: the number of waves, shuffles and output folders."""

import math
import re
import tracemalloc
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rankweave.kernels.pieces import (
    NOT_SCHEDULED,
    VectorCache,
    split_into_pieces,
    vector_record_dtype,
)
from rankweave.kernels.tiles import TrainingRun, train_tile
from rankweave.kernels.wavefront import Wavefront
from rankweave.operators.indexing import IdIndex
from rankweave.plans.inputs import load_ratings
from rankweave.sources.buckets import BucketLayout
from rankweave.storage import Scratch
from rankweave.training import sgd, wheel
from rankweave.training.config import TrainingConfig
from rankweave.training.grid import MatrixShape, TileGrid, TileLimits, plan_strips
from rankweave.training.resumable import SavedRun
from rankweave.training.tiles import TiledRatings
from tests.brute_force import Descent, read_rating_triples, to_weight_rows
from tests.compare import assert_same_rows, collect_rows

CONFIG = TrainingConfig(rank=2, num_blocks=2, epochs=2, beta=0.6, reg_lambda=0.1)
WHOLE = TileLimits(ratings=40)
ROUTED = TileLimits(ratings=40, whole_chunks=0)
STRIP_LIMITS = TileLimits(strip_ratings=25, few_users=0)


@pytest.fixture
def calls(monkeypatch):
    """Spy on a method and record its return values."""

    def spy(cls: type, name: str) -> list:
        results, method = [], getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: results.append(method(*args)) or results[-1]
        )
        return results

    return spy


@pytest.fixture
def tall(spark):
    """Return ratings for 60 users and 9 items, with one hot item and some duplicate pairs."""
    columns = "id DIV 4 AS user_id", "if(id % 3 = 0, 4, id % 11 % 9) AS item_id"
    return spark.range(240).selectExpr(*columns, "id % 5 * 1D AS rating")


def find_plan_ancestors(plan: str, pattern: str) -> list[list[str]]:
    """Return the ancestors of each node matching `pattern` in a printed query plan."""
    ancestors, stack = [], []
    for indent, node in re.findall(r"^([ :+-]*)(.+)$", plan, re.MULTILINE):
        stack = [
            *(entry for entry in stack if entry[0] < len(indent)),
            (len(indent), node),
        ]
        if re.search(pattern, node):
            ancestors.append([ancestor for _, ancestor in stack[:-1]])
    return ancestors


@pytest.mark.parametrize("limits", [WHOLE, ROUTED])
def test_loss_logging_adds_no_waves_and_ratings_are_not_shuffled(
    spark, odd_dir, calls, capsys, limits
):
    waves = calls(TiledRatings, "run_wave")
    loss_passes = calls(TiledRatings, "_measure")
    config = replace(CONFIG, epochs=3)
    ratings = load_ratings(spark, odd_dir)
    factors, losses, _ = sgd.fit_with_losses(ratings, config, limits=limits)
    assert factors.grid.front.num_bands == 2
    assert (
        (len(waves), len(loss_passes))
        == (len(factors.grid.front.waves(0, 6)), 1)
        == (13, 1)
    )

    expected = Descent(read_rating_triples(odd_dir), config)
    for epoch, loss in zip(range(3), losses, strict=True):
        expected.run_epoch(epoch)
        assert loss == pytest.approx(expected.losses(), rel=1e-9)
    assert_same_rows(factors.model().weights(), to_weight_rows(expected.vectors))

    waves[0].explain()
    scan_ancestors = find_plan_ancestors(
        capsys.readouterr().out, r"FileScan parquet \S*rankweave_"
    )
    assert len(scan_ancestors) == 1 + factors.grid.is_routed
    assert not any(
        "Exchange" in node for ancestors in scan_ancestors for node in ancestors
    )
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("limits", [WHOLE, ROUTED])
def test_checkpoints_add_no_waves_and_survive_crash_in_later_epoch(
    spark, odd_dir, out, calls, monkeypatch, limits
):
    config = replace(CONFIG, epochs=3)
    run_wave = TiledRatings.run_wave

    def failing_run_wave(tiles, run, pieces, wave):
        if wave == 8:
            raise ConnectionError("a crash, made up for this test")
        return run_wave(tiles, run, pieces, wave)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TiledRatings, "run_wave", failing_run_wave)
        SavedRun.begin(
            load_ratings(spark, odd_dir), config, out, limits=limits
        ).advance()

    resumed = SavedRun.open(spark, config, out)
    waves = calls(TiledRatings, "run_wave")
    assert resumed.sub_epochs_done == 2
    factors = resumed.advance()
    expected = Descent(read_rating_triples(odd_dir), config).run()
    assert_same_rows(factors.model().weights(), to_weight_rows(expected.vectors))
    assert len(waves) == len(factors.grid.front.waves(2, 6)) == 9
    assert [
        version.info["sub_epochs_done"] for version in resumed.folder.history()
    ] == [6, 4, 2, 0]


@pytest.mark.parametrize("limits, n_waves", [(WHOLE, 16), (ROUTED, 9)])
def test_early_stopping_returns_converged_snapshot_and_cleans_up_scratch(
    spark, odd_dir, calls, limits, n_waves
):
    config = replace(CONFIG, epochs=50)
    expected = Descent(read_rating_triples(odd_dir), config)
    losses = [expected.losses()[1]]
    for epoch in range(2):
        expected.run_epoch(epoch)
        losses.append(expected.losses()[1])
    threshold = (losses[1] / losses[0] + losses[2] / losses[1]) / 2

    waves = calls(TiledRatings, "run_wave")
    opened = calls(Scratch, "__enter__")
    closed = calls(Scratch, "__exit__")
    ratings = load_ratings(spark, odd_dir)
    factors, steps = sgd.fit_to_convergence(
        ratings, config, loss_ratio=threshold, limits=limits
    )
    assert [step.converged for step in steps] == [False, True]
    assert [step.row_loss for step in steps] == pytest.approx(losses[1:], rel=1e-9)
    assert_same_rows(factors.model().weights(), to_weight_rows(expected.vectors))
    assert (len(waves), len(opened)) == (n_waves, len(closed))


@pytest.mark.parametrize("hot_side, whole_chunks", [(0, 12), (1, 12), (0, 0), (1, 0)])
def test_unequal_bands_and_small_pages_do_not_change_the_result(
    spark, hot_side, whole_chunks
):
    id_exprs = ["if(id % 3 = 0, 11, id % 23)", "id DIV 4"][:: -1 if hot_side else 1]
    ratings = (
        spark.range(240)
        .selectExpr(*id_exprs, "id % 5 * 1D")
        .toDF("user_id", "item_id", "rating")
    )
    limits = TileLimits(
        12, 15, weights=2**24 if whole_chunks else 25, whole_chunks=whole_chunks
    )
    factors, losses, _ = sgd.fit_with_losses(ratings, CONFIG, limits=limits)
    wavefront = factors.grid.front
    assert (
        wavefront.bands(hot_side),
        wavefront.bands(1 - hot_side),
        wavefront.num_lanes,
    ) == (2, 3, 4)

    expected = Descent(collect_rows(ratings), CONFIG)
    for epoch, loss in zip(range(2), losses, strict=True):
        expected.run_epoch(epoch)
        assert loss == pytest.approx(expected.losses(), rel=1e-9)
    assert_same_rows(factors.model().weights(), to_weight_rows(expected.vectors))


def test_user_vectors_are_not_shuffled_between_runs_or_for_loss(
    tall, monkeypatch, capsys
):
    addressed = TiledRatings._addressed
    meet = BucketLayout.meet
    n_users_sent = []
    plans = []

    def spy_addressed(tiles, pieces, *args):
        n_users_sent.append(pieces.filter("kind = 0").count())
        return addressed(tiles, pieces, *args)

    def spy_meet(*args):
        (result_df := meet(*args)).explain()
        plans.append(capsys.readouterr().out)
        return result_df

    monkeypatch.setattr(TiledRatings, "_addressed", spy_addressed)
    monkeypatch.setattr(BucketLayout, "meet", spy_meet)
    expected = Descent(collect_rows(tall), CONFIG).run()
    with sgd._prepare_training(tall, CONFIG, None, STRIP_LIMITS) as (
        tiles,
        factors,
        rule,
    ):
        for epoch in range(CONFIG.epochs):
            factors = tiles.train_epoch(factors, rule, epoch)
        assert tiles.loss(factors) == pytest.approx(expected.losses(), rel=1e-9)
    assert_same_rows(factors.model().weights(), to_weight_rows(expected.vectors))
    assert n_users_sent[1:] == [0, 0]
    # Only the replicated item vectors are shuffled, to compute the loss.
    assert sum(plan.count("Exchange") for plan in plans) == 1


def test_strip_snapshots_do_not_write_duplicate_user_vectors(tall, monkeypatch):
    write, bytes_written = BucketLayout.write, []

    def spy_write(layout, df, path, *args, **kwargs):
        write(layout, df, path, *args, **kwargs)
        users = layout.spark.read.parquet(path).filter("kind = 0")
        bytes_written.append(
            users.selectExpr("coalesce(sum(length(records)), 0)").first()[0]
        )

    with sgd._prepare_training(tall, CONFIG, None, STRIP_LIMITS) as (
        tiles,
        factors,
        rule,
    ):
        monkeypatch.setattr(BucketLayout, "write", spy_write)
        snapshots = list(tiles.snapshots(factors, [rule], 0, CONFIG.epoch_ends))
    for epochs, snapshot in enumerate(snapshots, start=1):
        expected = Descent(collect_rows(tall), replace(CONFIG, epochs=epochs)).run()
        assert_same_rows(snapshot.model().weights(), to_weight_rows(expected.vectors))
    assert (
        sum(bytes_written)
        == 60 * (1 + CONFIG.sub_epochs) * vector_record_dtype(CONFIG.rank).itemsize
    )


def test_compressed_piece_is_smaller_than_raw_weights():
    rng = np.random.default_rng(0)
    records = np.empty(20_000, vector_record_dtype(3))
    records["position"], records["id"] = (
        range(20_000),
        rng.integers(1, 400, 20_000).cumsum(),
    )
    records["n_ratings"], records["vec"] = rng.geometric(0.1, 20_000), rng.random(
        (20_000, 3)
    )
    [piece] = split_into_pieces(
        Wavefront(1, [[0], [0]], 2**20), 0, records, NOT_SCHEDULED
    )
    assert np.array_equal(VectorCache.open(piece.to_pylist(), 3).records, records)
    assert len(pa.compress(piece["records"][0].as_py(), "zstd")) < 24 * len(records)


def test_stored_ratings_take_under_nine_bytes_each(spark, out):
    columns = "id DIV 9 AS user_id", "pmod(hash(id), 1500) * 1L AS item_id"
    ratings = spark.range(200_000).selectExpr(
        *columns, "pmod(hash(-id), 10) / 2 AS rating"
    )
    index = IdIndex.of(ratings)
    TiledRatings.write(
        index.encode(ratings), TileGrid.covering(index, CONFIG, TileLimits()), out
    )
    assert (
        sum(file.stat().st_size for file in Path(out).rglob("*.parquet")) < 9 * 200_000
    )


def test_task_peak_memory_is_under_twice_the_vector_size():
    records = np.zeros(400_000, vector_record_dtype(8))
    records["position"] = range(len(records))
    run = TrainingRun(
        Wavefront(1, [[0], [0]], 2**20), [8], [CONFIG.update_rule(1)], 0, [1, 2]
    )
    input_batches = list(split_into_pieces(run.front, 0, records, 0))
    tracemalloc.start()
    output_bytes = sum(
        batch["records"].nbytes for batch in train_tile(input_batches, run, 0)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert output_bytes >= 2 * records.nbytes and peak_bytes < 2 * records.nbytes


def test_strips_require_few_items_and_little_gain_from_more_parallelism():
    def get_strip_count(n_ratings, hot_share=0.1, users_per_item=15, cores=1000):
        sizes = n_ratings // 9, n_ratings // 9 // users_per_item
        shape = MatrixShape(n_ratings, sizes, (1000, int(hot_share * n_ratings)))
        return plan_strips(shape, 4, 3, cores)

    assert [get_strip_count(n * 10**6) for n in (5, 50, 300, 5000)] == [
        None,
        2,
        7,
        None,
    ]
    assert get_strip_count(10**8, users_per_item=1) is None
    assert [
        get_strip_count(10**8, hot_share=0.001, cores=cores) for cores in (16, 1000)
    ] == [3, None]


@pytest.mark.parametrize("n_waves", [32, 252, 2500])
def test_folders_per_epoch_grow_as_n_log_n_in_wave_count(spark, n_waves):
    """Check the worst case in the second epoch: every wave schedules rows for every later wave."""
    scheduled = spark.range(n_waves**2).selectExpr(
        f"{n_waves} + id DIV {n_waves} AS now", f"now + id % {n_waves} AS due"
    )
    buckets = scheduled.groupBy("now", wheel.bucket("due", "now").alias("bucket")).agg(
        F.min("due")
    )
    n_folders, all_on_time = buckets.selectExpr(
        "count(*)", "every(bucket BETWEEN now AND `min(due)`)"
    ).first()
    assert all_on_time and n_folders <= 2 * n_waves * math.log2(n_waves)


def test_timing_wheel_returns_rows_when_due_and_deletes_consumed_buckets(
    spark, monkeypatch, calls
):
    monkeypatch.setattr(wheel, "LEVEL_BITS", 2)
    written = calls(Scratch, "keep_by")
    due_waves = [-3, 5, 6, 8, 15, 16, 16, 63, 64, 85, 86]
    df = spark.createDataFrame(enumerate(due_waves), "number bigint, due bigint")
    with Scratch(spark) as scratch:
        timing_wheel, actual = (
            wheel.TimingWheel(scratch, "number bigint, due bigint"),
            [],
        )
        timing_wheel.file(df, 5)
        for wave in range(5, 90):
            if (due_df := timing_wheel.take(wave)) is not None:
                actual += [(row.number, wave) for row in due_df.collect()]
                timing_wheel.file(df.limit(0), wave + 1)
        actual += collect_rows(timing_wheel.take(-3))
        folders = [
            Path(urlparse(path).path) for tables in written for path in tables.values()
        ]
        assert [folder.name for folder in folders if folder.exists()] == ["bucket=-3"]
    assert sorted(actual) == list(enumerate(due_waves))
    assert sorted(written[0]) == [-3, 5, 6, 8, 12, 16, 48, 64]
