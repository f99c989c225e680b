"""Tests for partitioning the ratings matrix into tiles and scheduling them."""

import math
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankweave.kernels.wavefront import ITEM, SIDES, USER, Wavefront
from rankweave.operators.indexing import IdIndex
from rankweave.storage import Scratch
from rankweave.training.config import TrainingConfig
from rankweave.training.grid import (
    MatrixShape,
    TileGrid,
    TileLimits,
    find_balanced_splits,
    plan_bands,
)
from rankweave.training.tiles import build_segments

deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def make_wavefront(num_blocks: int, bands: tuple[int, int]) -> Wavefront:
    return Wavefront(
        num_blocks, [range(num_blocks * n_bands) for n_bands in bands], page_size=1
    )


@deterministic_settings
@given(
    num_blocks=st.integers(1, 4), bands=st.tuples(st.integers(1, 5), st.integers(1, 5))
)
def test_chunks_are_paired_in_visit_order_without_lane_conflicts(num_blocks, bands):
    wavefront = make_wavefront(num_blocks, bands)
    tiles_by_task = {}
    start, stop = 1, 2 * num_blocks + 2
    for side in SIDES:
        for chunk in wavefront.starts[side]:
            turn = start * wavefront.num_bands
            for sub_epoch, other_band in product(
                range(start, stop), range(bands[1 - side])
            ):
                wave, shift = turn + wavefront.band(side, chunk), (
                    -sub_epoch if side else sub_epoch
                )
                other_chunk = (chunk // bands[side] + shift) % num_blocks * bands[
                    1 - side
                ] + other_band
                tile = (other_chunk, chunk) if side else (chunk, other_chunk)
                assert wavefront.slot(*tile) == wave % wavefront.waves_per_epoch
                tiles_by_task.setdefault(
                    (wave, wavefront.lane(side, chunk, wave)), []
                ).append(tile)
                turn = wavefront.next_turn(side, turn)
    assert all(
        len(tiles) == 2 and tiles[USER] == tiles[ITEM]
        for tiles in tiles_by_task.values()
    )
    assert {wave for wave, _ in tiles_by_task} == set(wavefront.waves(start, stop))
    assert {lane for _, lane in tiles_by_task} == set(range(wavefront.num_lanes))


@pytest.mark.parametrize("hot_side", SIDES)
@pytest.mark.parametrize("rank", [3, 100])
@pytest.mark.parametrize("n_ratings", [5 * 10**power for power in range(8, 13)])
def test_tasks_per_epoch_scale_with_rating_count_under_skew(n_ratings, rank, hot_side):
    sizes = (n_ratings // 9, n_ratings // 128)
    max_ratings_per_id = (10**5, n_ratings // 10)
    step = 1 if hot_side == ITEM else -1
    limits = TileLimits()
    bands = plan_bands(
        MatrixShape(n_ratings, sizes[::step], max_ratings_per_id[::step]), 4, rank
    )
    wavefront = make_wavefront(4, bands)
    ratings_per_tile = min(limits.ratings, limits.weights / rank)
    n_tasks = wavefront.waves_per_epoch * wavefront.num_lanes
    assert n_ratings / limits.ratings <= n_tasks <= 1.25 * n_ratings / ratings_per_tile
    assert n_ratings / 10 / (4 * bands[1 - hot_side]) <= limits.hot_ratings


def test_grid_is_square_without_hot_ids():
    assert plan_bands(
        MatrixShape(8 * 10**8, (10**7, 10**5), (10**4, 10**6)), 4, 20
    ) == (10, 10)
    assert plan_bands(MatrixShape(0, (0, 0), (0, 0)), 4, 20) == (1, 1)


@deterministic_settings
@given(
    loads=st.lists(st.integers(1, 30), min_size=1, max_size=8),
    n_parts=st.integers(1, 5),
)
def test_balanced_splits_minimize_max_partition_load(loads, n_parts):
    def max_partition_load(starts) -> int:
        return max(
            sum(loads[start:end]) for start, end in pairwise([*starts, len(loads)])
        )

    starts = find_balanced_splits(loads, n_parts)
    candidates = combinations(range(1, len(loads)), min(n_parts, len(loads)) - 1)
    assert starts[0] == 0 and len(starts) <= n_parts
    assert max_partition_load(starts) == min(
        max_partition_load((0, *splits)) for splits in candidates
    )


def test_remaining_loads_are_split_evenly_around_outlier():
    assert find_balanced_splits([1] * 4 + [100] + [1] * 8, 4) == [0, 4, 5, 9]


def test_boundaries_balance_load_when_ids_are_sorted_by_popularity(spark):
    item_expr = "bigint(3000 * pow(pmod(xxhash64(id), 100000) / 100000, 3))"
    ratings = spark.range(64_000).selectExpr(
        "id DIV 8 user_id", f"{item_expr} item_id", "3D rating"
    )
    index = IdIndex.of(ratings)
    limits = TileLimits(ratings=1000, hot_ratings=200)
    grid = TileGrid.covering(index, TrainingConfig(3, 1, 1, 0.6, 0.1), limits)
    assert grid.front.bands(USER) == math.ceil(index.busiest[ITEM] / 200) > 20
    assert grid.front.bands(ITEM) == grid.front.num_lanes == 3
    # Equal-width bands would put 69% of the ratings in the first band.
    with Scratch(spark) as scratch:
        segments = build_segments(index.encode(ratings), grid, scratch)
        tile_sizes = [
            tile[2] for tile in segments.groupBy("slot", "lane").sum("size").collect()
        ]
    assert sum(tile_sizes) == 64_000 and max(tile_sizes) <= 2 * limits.ratings
    assert grid.starts[ITEM][1] < index.n_items / 6
