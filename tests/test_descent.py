"""Distributed SGD matches the sequential reference regardless of how the data is partitioned."""

from dataclasses import replace
from math import inf, nan
from pathlib import Path

import pytest

from rankweave.errors import DivergedError
from rankweave.kernels.pieces import vector_record_dtype
from rankweave.model import FactorModel
from rankweave.operators.indexing import IdIndex
from rankweave.plans import descent
from rankweave.plans.descent import PER_EPOCH_RUN, PER_UPDATE_RUN
from rankweave.plans.inputs import load_ratings, load_start_model
from rankweave.session import create_small_dataframe
from rankweave.storage import Scratch
from rankweave.training import sgd
from rankweave.training.config import TrainingConfig
from rankweave.training.grid import TileGrid, TileLimits, seeded_permutation
from rankweave.training.replicas import fit_with_replicas
from rankweave.training.tiles import TiledRatings, build_segments
from rankweave.training.wheel import TimingWheel
from tests import brute_force
from tests.brute_force import (
    Descent,
    read_start_vectors,
    read_rating_triples,
    to_weight_rows,
)
from tests.compare import assert_same_rows, collect_rows

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def make_sequential_descent(data_dir: str, config: TrainingConfig) -> Descent:
    return Descent(read_rating_triples(data_dir), config, read_start_vectors(data_dir))


@pytest.mark.parametrize(
    "schedule, first_user, epoch_losses",
    [
        ("per_update", [0.487156, 0.370149], [69.596726, 58.611882]),
        ("per_epoch", [1.432562, 0.299839], [33.309478, 7.488068]),
    ],
)
def test_matches_hand_computed_example(spark, schedule, first_user, epoch_losses):
    ratings = [(10, 7, 5), (10, 9, 3), (10, 40, 1), (20, 7, 4), (20, 40, 1)]
    ratings += [(100, 9, 2), (100, 40, 5), (300, 9, 4)]
    users = [(10, [0.1, 0.2]), (20, [0.3, 0.4]), (100, [0.5, 0.6]), (300, [0.7, 0.8])]
    items = [(7, [0.9, 0.1]), (9, [0.5, 0.5]), (40, [0.2, 0.8])]
    initial_model = FactorModel(
        create_small_dataframe(spark, users, "user_id bigint, vec array<double>"),
        create_small_dataframe(spark, items, "item_id bigint, vec array<double>"),
        rank=2,
    )
    config = TrainingConfig(2, 3, 2, 0.6, 0.1, schedule)
    factors, losses, final_loss = sgd.fit_with_losses(
        create_small_dataframe(spark, ratings, RATINGS_SCHEMA), config, initial_model
    )
    user_vector = factors.model().users.filter("user_id = 10").first().vec
    assert user_vector == pytest.approx(first_user, abs=1e-6)
    assert [loss.row_loss for loss in losses] == pytest.approx(epoch_losses, abs=1e-6)
    assert final_loss == losses[-1]


@pytest.mark.parametrize(
    "query, config",
    [
        (descent.fit_per_update, PER_UPDATE_RUN),
        (descent.fit_per_epoch, PER_EPOCH_RUN),
        (descent.fit_nonnegative, replace(PER_EPOCH_RUN, nonnegative=True)),
    ],
)
def test_final_weights_match_reference(spark, filled_dir, query, config):
    expected = make_sequential_descent(filled_dir, config).run()
    assert_same_rows(query(spark, filled_dir), to_weight_rows(expected.vectors))


@pytest.mark.parametrize(
    "num_blocks, tile_ratings, num_bands, whole_chunks",
    [(1, 50, 4, 12), (3, 25, 3, 12), (1, 50, 4, 0), (3, 25, 3, 0)],
)
def test_result_is_independent_of_tiling(
    spark, odd_dir, as_if_huge, num_blocks, tile_ratings, num_bands, whole_chunks
):
    config = TrainingConfig(2, num_blocks, 2, 0.6, 0.1)
    ratings = load_ratings(spark, odd_dir)
    limits = TileLimits(tile_ratings, tile_ratings, whole_chunks=whole_chunks)
    expected = Descent(read_rating_triples(odd_dir), config).run()

    factors = sgd.fit(ratings, config, limits=limits)
    assert factors.grid.front.num_bands == num_bands
    assert_same_rows(factors.model().weights(), to_weight_rows(expected.vectors))
    expected_indices = [(*key, idx) for key, idx in expected.index.items()]
    assert_same_rows(factors.vectors().drop("vec"), expected_indices)

    *_, final_loss = sgd.fit_with_losses(ratings.repartition(3), config, limits=limits)
    assert final_loss == pytest.approx(expected.losses(), rel=1e-9)


def run_shuffled_descent(ratings: list[tuple], config: TrainingConfig) -> Descent:
    block_sizes = [
        len({rating[column] for rating in ratings}) // config.num_blocks
        for column in (0, 1)
    ]
    permutations = [
        seeded_permutation(config.seed, side, size)
        for side, size in zip("WH", block_sizes)
    ]

    def sort_key(*indices: int) -> tuple:
        offsets = (index // config.num_blocks for index in indices)
        return tuple(
            (offset * stride + shift) % size if offset < size else offset
            for offset, size, (stride, shift) in zip(offsets, block_sizes, permutations)
        )

    return Descent(ratings, config, order=sort_key).run()


@pytest.mark.parametrize("schedule, beta", [("per_update", 0.6), ("per_epoch", 0.8)])
def test_shuffled_training_on_synthetic_low_rank_matrix(
    spark, medium_dir, schedule, beta
):
    line_items = spark.read.parquet(f"{medium_dir}/lineitem.parquet")
    orders = spark.read.parquet(f"{medium_dir}/orders.parquet")
    ratings = line_items.join(
        orders, line_items.l_orderkey == orders.o_orderkey
    ).selectExpr(
        "o_custkey * 7 + 3 AS user_id",
        "l_partkey * 5 + 1 AS item_id",
        "1D + (o_custkey % 3) * (l_partkey % 3) AS rating",
    )
    config = TrainingConfig(3, 4, 2, beta, 0.1, schedule, shuffled=True)
    _, (first_loss, second_loss), _ = sgd.fit_with_losses(ratings.distinct(), config)
    assert second_loss.row_loss < first_loss.row_loss
    expected = run_shuffled_descent(collect_rows(ratings.distinct()), config)
    assert second_loss == pytest.approx(expected.losses(), rel=1e-9)


@pytest.mark.parametrize(
    "limits, num_bands",
    [(TileLimits(), 1), (TileLimits(40), 2), (TileLimits(20, whole_chunks=0), 3)],
)
def test_shuffled_order_is_independent_of_tiling(spark, odd_dir, limits, num_bands):
    config = TrainingConfig(2, 2, 1, 0.6, 0.1, shuffled=True)
    factors, _, loss = sgd.fit_with_losses(
        load_ratings(spark, odd_dir), config, limits=limits
    )
    assert factors.grid.front.num_bands == num_bands
    expected = run_shuffled_descent(read_rating_triples(odd_dir), config)
    assert_same_rows(factors.model().weights(), to_weight_rows(expected.vectors))
    expected_indices = [(*key, idx) for key, idx in expected.index.items()]
    assert_same_rows(factors.vectors().drop("vec"), expected_indices)
    assert loss == pytest.approx(expected.losses(), rel=1e-9)
    assert loss != pytest.approx(
        Descent(read_rating_triples(odd_dir), config).run().losses(), rel=1e-6
    )


@pytest.mark.parametrize("num_chunks", [6, 18])
def test_routed_traffic_scales_with_rating_count_not_chunk_count(
    spark, monkeypatch, num_chunks
):
    ratings = spark.range(3000).selectExpr(
        "id DIV 2 user_id", "id % 499 item_id", "3D rating"
    )
    record_counts = []
    original_take = TimingWheel.take

    def take_spy(wheel, wave):
        if pieces := original_take(wheel, wave):
            n_bytes = pieces.selectExpr("sum(length(records))").first()[0]
            record_counts.append(n_bytes // vector_record_dtype(2).itemsize)
        return pieces

    monkeypatch.setattr(TimingWheel, "take", take_spy)
    limits = TileLimits(ratings=3000 // num_chunks**2 + 1, whole_chunks=0)
    factors = sgd.fit(ratings, TrainingConfig(2, 6, 1, 0.6, 0.1), limits=limits)
    assert (
        factors.grid.front.waves_per_epoch == factors.grid.front.num_lanes == num_chunks
    )
    assert 1999 < sum(record_counts) <= 2 * 3000 + 1999 < num_chunks * 1999


def test_routed_training_handles_mid_epoch_start_and_empty_input(
    spark, odd_dir, empty_dir
):
    config = TrainingConfig(2, 3, 1, 0.6, 0.1)
    limits = TileLimits(25, whole_chunks=0)
    expected = Descent(read_rating_triples(odd_dir), config)
    expected.run_epoch(4, only_stratum=2)
    factors = sgd.fit_stratum(load_ratings(spark, odd_dir), config, None, 4, 2, limits)
    assert_same_rows(factors.model().weights(), to_weight_rows(expected.vectors))
    empty_factors, _, loss = sgd.fit_with_losses(
        load_ratings(spark, empty_dir), config, limits=limits
    )
    assert (empty_factors.vectors().count(), loss) == (0, (0.0, 0.0))


def test_hot_item_is_split_across_bounded_tiles(spark):
    ratings = spark.range(60_000).selectExpr(
        "id DIV 3 AS user_id", "if(id % 3 = 0, 0, id % 997) AS item_id", "3D AS rating"
    )
    index = IdIndex.of(ratings)
    limits = TileLimits(ratings=1000, hot_ratings=1000)
    grid = TileGrid.covering(index, replace(PER_UPDATE_RUN, num_blocks=2), limits)
    with Scratch(spark) as scratch:
        segments = build_segments(index.encode(ratings), grid, scratch)
        tiles = segments.groupBy("slot", "chunk", "lane").sum("size").collect()
    assert sum(tile[3] for tile in tiles) == 60_000
    assert max(tile[3] for tile in tiles) <= 2 * 1000
    for column in ("chunk", "lane"):
        assert len({(tile.slot, tile[column]) for tile in tiles}) == len(tiles)


def test_replication_is_noop_without_hot_ids(spark, any_dir):
    expected = make_sequential_descent(any_dir, PER_EPOCH_RUN).run()
    assert_same_rows(
        descent.fit_split_hot_ids(spark, any_dir), to_weight_rows(expected.vectors)
    )


def test_hot_id_replication_keeps_rmse_close_to_reference(spark, medium_dir):
    reference_vectors = make_sequential_descent(medium_dir, PER_EPOCH_RUN).run().vectors
    ratings = load_ratings(spark, medium_dir)
    initial_model = load_start_model(spark, medium_dir)
    model = fit_with_replicas(
        ratings, PER_EPOCH_RUN, initial_model, ratings_per_replica=100
    )
    rows = collect_rows(model.vectors())
    assert sorted(row[:2] for row in rows) == sorted(reference_vectors)
    rmse = brute_force.rmse(
        read_rating_triples(medium_dir), {row[:2]: row[2] for row in rows}
    )
    assert (
        0
        < abs(
            rmse / brute_force.rmse(read_rating_triples(medium_dir), reference_vectors)
            - 1
        )
        < 0.02
    )


def test_only_hot_id_means_are_persisted_between_epochs(spark, monkeypatch):
    original_keep, row_counts = Scratch.keep, []

    def keep_spy(scratch, df):
        persisted_df = original_keep(scratch, df)
        if "owner" in persisted_df.columns:
            row_counts.append(persisted_df.count())
        return persisted_df

    monkeypatch.setattr(Scratch, "keep", keep_spy)
    columns = (
        "id DIV 2 AS user_id",
        "if(id % 2 = 0, -1, id % 40) AS item_id",
        "3D AS rating",
    )
    ratings = spark.range(200).selectExpr(*columns)
    model = fit_with_replicas(ratings, PER_EPOCH_RUN, ratings_per_replica=20)
    assert row_counts == [1, 1] and (model.users.count(), model.items.count()) == (
        100,
        21,
    )


def test_hot_id_gets_requested_replica_count(spark, monkeypatch):
    grids, original_write = [], TiledRatings.write
    monkeypatch.setattr(
        TiledRatings,
        "write",
        lambda *args: grids.append(args[1]) or original_write(*args),
    )
    ratings = spark.range(60_000).selectExpr(
        "id AS user_id", "0L AS item_id", "3D AS rating"
    )
    fit_with_replicas(ratings, replace(PER_EPOCH_RUN, epochs=0), ratings_per_replica=2)
    # Users are hashed across the item's 30,000 replicas, which leaves about one in seven empty.
    assert 25_000 < grids[0].n_items <= 30_000


def test_more_blocks_than_ids(spark):
    ratings = [(1, 1, 4.0), (2, 1, 0.0), (2, 5, 2.0)]
    config = TrainingConfig(1, 5, 1, 0.6, 0.1)
    factors = sgd.fit(create_small_dataframe(spark, ratings, RATINGS_SCHEMA), config)
    assert_same_rows(
        factors.model().weights(),
        to_weight_rows(Descent(ratings, config).run().vectors),
    )


def test_zero_epochs_returns_initial_weights(spark, odd_dir):
    initial_vectors = make_sequential_descent(odd_dir, PER_UPDATE_RUN).vectors
    assert_same_rows(
        descent.fit_per_update(spark, odd_dir, epochs=0),
        to_weight_rows(initial_vectors),
    )


@pytest.mark.parametrize("settings", [{}, {"epoch": 2, "stratum": 0, "num_blocks": 3}])
def test_single_stratum_matches_reference(spark, odd_dir, settings):
    reference = make_sequential_descent(
        odd_dir, replace(PER_UPDATE_RUN, num_blocks=settings.get("num_blocks", 4))
    )
    reference.run_epoch(
        settings.get("epoch", 0), only_stratum=settings.get("stratum", 1)
    )
    assert_same_rows(
        descent.train_stratum(spark, odd_dir, **settings),
        to_weight_rows(reference.vectors),
    )


def test_loss_log_matches_reference(spark, any_dir, out):
    reference = make_sequential_descent(any_dir, PER_UPDATE_RUN)
    expected = []
    for epoch in range(3):
        reference.run_epoch(epoch)
        expected.append((epoch, *reference.losses()))
    assert_same_rows(descent.factorize_with_loss_log(spark, any_dir, out), expected)

    (log_path,) = Path(out).glob("loss/*/3factors.txt")
    log_rows = [
        tuple(map(float, line.split(","))) for line in log_path.read_text().splitlines()
    ]
    assert_same_rows(
        log_rows[:-1], [(float(epoch), loss) for epoch, loss, _ in expected]
    )
    assert log_rows[-1] == log_rows[-2][1:]


@pytest.mark.parametrize("query", [descent.fit_per_epoch, descent.fit_until_converged])
def test_raises_on_divergence(spark, odd_dir, query):
    with pytest.raises(DivergedError):
        query(spark, odd_dir, beta=0.0, num_blocks=1)


@pytest.mark.parametrize(
    "change",
    [
        {"rank": 0},
        {"rank": 2.5},
        {"num_blocks": 0},
        {"num_blocks": None},
        {"epochs": -1},
        {"beta": nan},
        {"beta": -0.1},
        {"reg_lambda": inf},
        {"schedule": "Per Epoch"},
    ],
)
def test_rejects_invalid_parameters(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(PER_UPDATE_RUN, **change)


def test_rejects_rank_mismatch_and_out_of_range_stratum(spark, odd_dir):
    ratings = load_ratings(spark, odd_dir)
    initial_model = load_start_model(spark, odd_dir, rank=2)
    with pytest.raises(ValueError, match="rank 2"):
        sgd.fit(ratings, PER_UPDATE_RUN, initial_model)
    with pytest.raises(ValueError, match="no stratum 4"):
        descent.train_stratum(spark, odd_dir, stratum=4)
