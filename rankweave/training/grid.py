"""Plan how a rating matrix is partitioned into tiles.

Follows Gemulla et al., "Large-scale matrix factorization with distributed stochastic gradient
descent" (KDD 2011), in which the blocks of a stratum are independent. Blocks grow with the data, so
they cannot be the unit of work and are split into the tiles of a
:class:`~rankweave.kernels.wavefront.Wavefront`. Tile boundaries depend on the data but do not
affect the result.

Each side has its own band count. A hot item requires many user bands to limit its ratings per tile,
in which case few item bands are needed. This keeps the task count per epoch proportional to the
number of ratings. Bands are load-balanced within each block, which isolates a hot id in its own
band.

Each additional item band shuffles all user vectors once more per stratum. When there are many users
and extra lanes would add little parallelism, items are not split, and each tile is a *strip*
spanning its block.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, when

from rankweave import model
from rankweave.functions.vectors import constant_array
from rankweave.kernels.wavefront import ITEM, SIDES, USER, Wavefront
from rankweave.operators.indexing import IdIndex
from rankweave.operators.numbering import number_rows
from rankweave.training.config import TrainingConfig

# Number of equal-load ranges per band. Their endpoints are the candidate band boundaries.
RANGES_PER_BAND = 16
MAX_PAGE_SIZE = 2**20
# Splitting items justifies the extra shuffle if it raises parallelism by more than this factor.
WORTHWHILE_GAIN = 4


@dataclass(frozen=True)
class TileLimits:
    """Per-task size limits. None of them affects the result.

    Attributes:
        ratings: Target number of ratings per tile.
        hot_ratings: Limit on the ratings of a single user or item in a tile. These are processed
            sequentially however they are split, so smaller tiles would only add waves.
        weights: Number of weights per side that a typical task holds in memory.
        whole_chunks: Maximum chunks per side for which chunks are shuffled whole, since most tiles
            then need most of their vectors. Above it, a vector is routed only to tiles that use it.
        shared_factors: Maximum total rank of models trained in the same waves. A task updates them
            sequentially, so additional models are better run on other cores.
        strip_ratings: Target number of ratings per strip.
        few_users: User count up to which shuffling user vectors is too cheap to justify strips,
            and runs on several grids may occupy storage at the same time.
    """

    ratings: int = 500_000
    hot_ratings: int = 2_000_000
    weights: int = 2**24
    whole_chunks: int = 12
    shared_factors: int = 32
    strip_ratings: int = 3_000_000
    few_users: int = 2**20


class MatrixShape(NamedTuple):
    """The total rating count and, for each side, the id count and maximum ratings per id."""

    n_ratings: int
    sizes: tuple[int, int]
    busiest: tuple[int, int]


def plan_bands(
    shape: MatrixShape, num_blocks: int, width: int, limits: TileLimits = TileLimits()
) -> tuple[int, int]:
    """Return the user and item band counts that satisfy ``limits`` with the fewest tiles.

    The number of vectors in a task is bounded by both its chunk sizes and its tile's rating count,
    so either small chunks or small tiles are enough to limit memory use.
    """

    def get_min_bands(
        chunks: Sequence[float], ratings: float, hot_ratings: float
    ) -> tuple[int, int]:
        min_chunks = (
            max(chunks[side], shape.busiest[1 - side] / hot_ratings) for side in SIDES
        )
        min_bands = [max(1, math.ceil(n / num_blocks)) for n in min_chunks]
        n_tiles = shape.n_ratings / ratings / num_blocks**2
        # Equal band counts maximize lanes and minimize waves, unless one side requires more bands.
        target_bands = (
            min(math.sqrt(n_tiles), n_tiles / min_bands[1 - side]) for side in SIDES
        )
        return tuple(
            max(minimum, math.ceil(n)) for minimum, n in zip(min_bands, target_bands)
        )

    max_vectors = limits.weights / width
    small_chunks = get_min_bands(
        [n / max_vectors for n in shape.sizes], limits.ratings, limits.hot_ratings
    )
    small_tiles = get_min_bands(
        [0, 0], min(limits.ratings, max_vectors), min(limits.hot_ratings, max_vectors)
    )
    return min(small_chunks, small_tiles, key=math.prod)


def plan_strips(
    shape: MatrixShape,
    num_blocks: int,
    width: int,
    cores: int,
    limits: TileLimits = TileLimits(),
) -> int | None:
    """Return the user band count for a strip layout, or None if items should also be split.

    Only one strip per block runs at a time, while any grid's parallelism is limited by the core
    count and the hottest item's sequential updates. Item vectors pass through every strip, so
    strips are used only if the item shuffle volume does not exceed that of the users.
    """
    (n_users, n_items), max_vectors = shape.sizes, limits.weights / width
    min_chunks = max(
        shape.n_ratings / num_blocks / limits.strip_ratings, n_users / max_vectors
    )
    bands = max(1, math.ceil(min_chunks / num_blocks))
    gain = min(cores, shape.n_ratings / max(1, shape.busiest[ITEM])) / num_blocks
    eligible = (
        n_users > limits.few_users
        and gain <= WORTHWHILE_GAIN
        and bands * n_items <= n_users
    )
    return bands if eligible and n_items / num_blocks <= max_vectors else None


def find_balanced_splits(loads: Sequence[int], n_parts: int) -> list[int]:
    """Return the start indices of at most ``n_parts`` balanced, contiguous partitions of ``loads``.

    An oversized load gets its own partition.
    """

    def split(limit: int) -> list[int]:
        starts, current_load = [], math.inf
        for i, load in enumerate(loads):
            current_load += load
            if current_load > limit:
                starts.append(i)
                current_load = load
        return starts

    return split(
        bisect_left(
            range(sum(loads)), True, key=lambda limit: len(split(limit)) <= n_parts
        )
    )


@dataclass(frozen=True)
class TileGrid:
    """The partitioning of a rating matrix into blocks, and of blocks into bands.

    Each id has a *position* on its side, ordered by block and then by processing order.

    Attributes:
        rank: The rank that the ratings are scheduled for.
        max_width: Maximum number of weights per id that fit in a task's memory.
        starts, page_size: See :class:`~rankweave.kernels.wavefront.Wavefront`.
        in_strips: Whether to use strips, where items are not split and users stay in their lanes.
    """

    num_blocks: int
    n_users: int
    n_items: int
    n_ratings: int
    order_seed: int | None
    rank: int
    max_width: int
    is_routed: bool
    page_size: int
    starts: Sequence[Sequence[int]] = ()
    in_strips: bool = False

    @classmethod
    def covering(
        cls,
        index: IdIndex,
        config: TrainingConfig,
        limits: TileLimits,
        width: int | None = None,
    ) -> TileGrid:
        """Build the grid for one run, or for several similar runs whose ranks sum to ``width``."""
        blocks = config.num_blocks
        width = width or config.rank
        shape = MatrixShape(
            index.n_ratings, (index.n_users, index.n_items), index.busiest
        )
        cores = index.ids.sparkSession.sparkContext.defaultParallelism
        strips = plan_strips(shape, blocks, width, cores, limits)
        bands = (strips, 1) if strips else plan_bands(shape, blocks, width, limits)
        chunk_size = max(
            1, *(n / (blocks * n_bands) for n, n_bands in zip(shape.sizes, bands))
        )
        capacity = int(limits.weights / chunk_size)
        is_routed = not strips and (
            blocks * max(bands) > limits.whole_chunks or capacity < width
        )
        max_width = max(capacity, width)
        span = math.ceil(max(shape.sizes) / blocks)
        page_size = max(1, min(span, limits.weights // max_width, MAX_PAGE_SIZE))
        matrix_args = blocks, *shape.sizes, shape.n_ratings, config.order_seed
        grid = cls(
            *matrix_args,
            config.rank,
            max_width,
            is_routed,
            page_size,
            in_strips=bool(strips),
        )
        return replace(grid, starts=grid._starts_by_load(index.ids, bands))

    @cached_property
    def front(self) -> Wavefront:
        """The wavefront schedule that assigns chunk pairs to waves and lanes."""
        resident = USER if self.in_strips else None
        return Wavefront(
            self.num_blocks, [*map(list, self.starts)], self.page_size, resident
        )

    def span(self, side: int) -> int:
        """Return the number of positions per block for ``side``."""
        return max(1, math.ceil(self._size(side) / self.num_blocks))

    def position(self, side: int, idx: str) -> str:
        """Return a SQL expression that maps a matrix index to its position."""
        offset = self._permuted(side, f"({idx} DIV {self.num_blocks})")
        return f"({idx} % {self.num_blocks} * {self.span(side)}L + {offset})"

    def with_positions(self, ids: DataFrame) -> DataFrame:
        """Add ``kind`` and ``position`` columns derived from ``side`` and ``idx``."""
        return ids.withColumn("kind", expr(f"int(side = '{model.ITEMS}')")).selectExpr(
            "*",
            f"{_select_by_kind_sql(*(self.position(side, 'idx') for side in SIDES))} AS position",
        )

    def with_indices(self, df: DataFrame) -> DataFrame:
        """Add ``side`` and ``idx`` columns. This is the inverse of :meth:`with_positions`."""

        def build_idx_sql(side: int) -> str:
            offset = self._permuted(
                side, f"(position % {self.span(side)})", backwards=True
            )
            return f"{offset} * {self.num_blocks} + position DIV {self.span(side)}"

        side_sql = _select_by_kind_sql(*map(repr, model.SIDES))
        idx_sql = _select_by_kind_sql(*map(build_idx_sql, SIDES))
        return df.selectExpr("*", f"{side_sql} AS side", f"{idx_sql} AS idx")

    def with_user_chunks(self, df: DataFrame) -> DataFrame:
        """Add the ``chunk`` containing each ``user`` position, found by binary search."""
        starts = constant_array(list(self.starts[USER]), "bigint")
        df = df.withColumn("chunk", lit(0))
        for bit in reversed(range((len(self.starts[USER]) - 1).bit_length())):
            candidate = col("chunk") + 2**bit
            can_advance = get(starts, candidate) <= col("user")
            df = df.withColumn(
                "chunk", when(can_advance, candidate).otherwise(col("chunk"))
            )
        return df

    def by_page(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per ``position`` page, shared by users and items."""
        n_pages = math.ceil(
            self.num_blocks * max(map(self.span, SIDES)) / self.page_size
        )
        return df.repartitionById(n_pages, expr(f"int(position DIV {self.page_size})"))

    def _starts_by_load(
        self, ids: DataFrame, bands: tuple[int, int]
    ) -> list[list[int]]:
        ranges = self._stretches(ids, bands) if max(bands) > 1 else {}
        starts = [[], []]
        for side in SIDES:
            for block in range(self.num_blocks):
                block_ranges = sorted(ranges.get((side, block), []))
                splits = find_balanced_splits(
                    [load for _, load in block_ranges], bands[side]
                )[1:]
                # Unused bands are left empty at the start of the block.
                starts[side] += [block * self.span(side)] * (bands[side] - len(splits))
                starts[side] += [block_ranges[i][0] for i in splits]
        return starts

    def _stretches(
        self, ids: DataFrame, bands: tuple[int, int]
    ) -> dict[tuple, list[tuple]]:
        """Return the start position and load of several ranges per band, keyed by side and block.

        An id's load is its rating count plus the average count per id, so a balanced band has at
        most twice the average number of ratings and of ids. An id with at least twice the target
        load of a range gets its own range.
        """
        average = _select_by_kind_sql(
            *(f"{self.n_ratings // max(1, self._size(side))}L" for side in SIDES)
        )
        positions = self.with_positions(ids)
        loads = positions.selectExpr(
            "kind", "position", f"n_ratings + {average} AS load"
        )
        cumulative, totals = number_rows(
            loads,
            ["position"],
            "earlier",
            group=col("kind"),
            num_groups=2,
            weight="load",
        )
        range_counts = (
            RANGES_PER_BAND * self.num_blocks * n_bands for n_bands in bands
        )
        target_load = _select_by_kind_sql(
            *(f"{max(1, total) / count}D" for total, count in zip(totals, range_counts))
        )
        block = expr(f"position DIV {_select_by_kind_sql(*map(self.span, SIDES))}")
        grouped = cumulative.groupBy(
            "kind", block, expr(f"floor((earlier + load / 2) / {target_load})")
        )
        ranges = defaultdict(list)
        for side, block, _, start, load in grouped.agg(
            F.min("position"), F.sum("load")
        ).collect():
            ranges[side, block].append((start, load))
        return ranges

    def _size(self, side: int) -> int:
        return self.n_users if side == USER else self.n_items

    def _permuted(self, side: int, offset: str, backwards: bool = False) -> str:
        """Return SQL that permutes the offsets common to all blocks; an extra offset stays last."""
        size = self._size(side) // self.num_blocks
        if self.order_seed is None or size < 2:
            return offset
        stride, shift = seeded_permutation(self.order_seed, model.SIDES[side], size)
        if backwards:
            stride = pow(stride, -1, size)
            shift = -shift * stride % size
        permuted = f"bigint((CAST({offset} AS decimal(18, 0)) * {stride}BD + {shift}BD) % {size}BD)"
        return f"if({offset} < {size}, {permuted}, {offset})"


def seeded_permutation(seed: int, side: str, size: int) -> tuple[int, int]:
    """Return a stride and shift so ``(x * stride + shift) % size`` permutes ``range(size)``."""
    rng = Random(f"{seed}:{side}")
    stride = int(rng.random() * size)
    shift = int(rng.random() * size)
    while math.gcd(stride, size) != 1:
        stride += 1
    return stride, shift


def _select_by_kind_sql(user_expr: object, item_expr: object) -> str:
    return f"if(kind = {ITEM}, {item_expr}, {user_expr})"
