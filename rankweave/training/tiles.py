"""Stratified gradient descent in tasks of bounded size, equivalent to a sequential loop.

:mod:`rankweave.training.grid` partitions the matrix into tiles, which run in waves. The ratings are
sorted, scheduled and stored once, as :mod:`~rankweave.kernels.segments` in a table that is
partitioned by slot and bucketed by lane. Each task in a wave reads its own tile's file, so only
the vectors are shuffled.

With few chunks, all vectors pass through every wave. With many, that would move each vector
thousands of times per epoch, so :mod:`rankweave.training.routing` is used instead. A grid of strips
needs no shuffle: each task writes its vectors directly to the buckets where they are next needed.
User vectors stay in those buckets for loss evaluation or for a subsequent run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from rankweave.functions.vectors import constant_array
from rankweave.jvm import bind_to_session
from rankweave.kernels import tiles as kernel
from rankweave.kernels.pieces import PIECE_SCHEMA
from rankweave.kernels.sgd import UpdateRule
from rankweave.kernels.tiles import TrainingRun
from rankweave.kernels.wavefront import ITEM, SIDES, USER
from rankweave.operators.numbering import sort_with_tiebreaker
from rankweave.session import get_shuffle_partitions, with_settings
from rankweave.sources.buckets import BucketLayout
from rankweave.storage import Scratch, list_names, materialize
from rankweave.training import routing
from rankweave.training.factors import Factors, Loss
from rankweave.training.grid import TileGrid

log = logging.getLogger(__name__)

# A lost executor costs at most this many waves of recomputation.
WAVES_PER_CHECKPOINT = 8

# Factor pieces and segments are large rows, so Parquet should process them in small batches.
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
WAVE_SETTINGS = {**LARGE_ROW_OPTIONS, "spark.sql.parquet.columnarReaderBatchSize": 16}
COMPACT_OPTIONS = {
    **LARGE_ROW_OPTIONS,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

TILE_KEYS = ("slot", "lane")
CONTENT_COLUMNS = ("kind", "chunk", "position", "records")


def build_segments(encoded: DataFrame, grid: TileGrid, scratch: Scratch) -> DataFrame:
    """Sort ``(i, j, rating)`` rows into training order and pack them into tile segments.

    This is the only place where individual ratings are shuffled. A segment's ``position`` is the
    step of its first rating; in a grid of strips, it is relative to the start of the strip.
    """
    num_blocks = grid.num_blocks
    span = grid.span(USER)
    blocks_df = encoded.selectExpr(
        f"int(pmod(j - i, {num_blocks}) * {num_blocks} + i % {num_blocks}) AS block",
        f"{grid.position(USER, 'i')} AS user",
        f"{grid.position(ITEM, 'j')} AS item",
        "rating",
    )
    # Spark sorts much faster by the first key than by later ones, so encode the row in it too.
    sort_keys = (
        col("block").cast("bigint") * span + col("user") % span,
        "item",
        "rating",
    )
    pack = partial(kernel.pack_ratings, front=grid.front, rank=grid.rank)
    if grid.in_strips:
        num_lanes = grid.front.num_lanes
        strip_id = expr(f"int(block DIV {num_blocks} * {num_lanes} + chunk)")
        partitioned = (
            grid.with_user_chunks(blocks_df)
            .repartitionById(num_blocks * num_lanes, strip_id)
            .drop("chunk")
        )
        return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            pack, kernel.SEGMENT_SCHEMA
        )
    if grid.front.num_bands == 1:
        # Each block is a single tile, so one task can process it and number its steps locally.
        num_partitions = min(
            num_blocks**2, max(num_blocks, get_shuffle_partitions(encoded.sparkSession))
        )
        sorted_df = blocks_df.repartitionById(
            num_partitions, "block"
        ).sortWithinPartitions(*sort_keys)
        return sorted_df.mapInArrow(pack, kernel.SEGMENT_SCHEMA)
    sorted_df = sort_with_tiebreaker(scratch.keep(blocks_df), *sort_keys)
    segments = sorted_df.mapInArrow(pack, kernel.SEGMENT_SCHEMA)
    return _add_partition_offsets(segments).repartition(*TILE_KEYS)


def _add_partition_offsets(segments: DataFrame) -> DataFrame:
    """Offset each position by the number of its block's ratings in earlier partitions."""
    segments = materialize(segments.withColumn("task", spark_partition_id()))
    running_total = F.sum("size").over(Window.partitionBy("block").orderBy("task"))
    offsets = (
        segments.groupBy("block", "task")
        .agg(expr("sum(size) AS size"))
        .select("block", "task", (running_total - col("size")).alias("shift"))
    )
    joined = segments.join(offsets, ["block", "task"])
    return joined.withColumn("position", expr("position + shift")).drop("task", "shift")


def _add_strip_offsets(segments: DataFrame, grid: TileGrid) -> DataFrame:
    """Offset each position by the number of its block's ratings in earlier strips."""
    num_bands = grid.front.num_bands
    strip_id = expr(f"int(slot DIV {num_bands} * {grid.front.num_lanes} + lane)")
    sizes = np.zeros((grid.num_blocks**2, num_bands), np.int64)
    for idx, size in segments.groupBy(strip_id).agg(F.sum("size")).collect():
        sizes.flat[idx] = size
    offsets = constant_array((sizes.cumsum(axis=1) - sizes).ravel().tolist(), "bigint")
    return segments.withColumn("position", col("position") + offsets[strip_id]).drop(
        "size"
    )


def _read_segments(lanes: BucketLayout, grid: TileGrid, path: str) -> DataFrame:
    if not grid.in_strips:
        return lanes.read(f"{path}/segments", kernel.STORED_SCHEMA, "slot")
    segments = lanes.read(
        f"{path}/segments", f"{kernel.STORED_SCHEMA}, size bigint", "slot"
    )
    return _add_strip_offsets(segments, grid)


def _get_lane_buckets(spark: SparkSession, grid: TileGrid) -> BucketLayout:
    # A wave's partitioning is fixed, so AQE only helps to size the timing wheel's files.
    session = with_settings(
        spark, WAVE_SETTINGS | {"spark.sql.adaptive.enabled": grid.is_routed}
    )
    return BucketLayout.by(session, "lane", grid.front.num_lanes)


def _get_pieces_to_move(factors: Factors) -> DataFrame:
    """Return the factor pieces that are not already bucketed in their target lanes."""
    return (
        factors.pieces.filter(f"kind = {ITEM}") if factors.in_lanes else factors.pieces
    )


@dataclass(frozen=True)
class TiledRatings:
    """Ratings stored for training. Any number of models on the same grid can share them.

    The tables, and DataFrames derived from them, belong to a session with ``WAVE_SETTINGS``.
    ``tickets`` holds the routing table and is set only for routed grids.
    """

    grid: TileGrid
    lanes: BucketLayout
    segments: DataFrame
    tickets: DataFrame | None = None

    @classmethod
    def write(cls, encoded: DataFrame, grid: TileGrid, path: str) -> TiledRatings:
        """Partition ``(i, j, rating)`` rows into tiles and write them to a new folder."""
        lanes = _get_lane_buckets(encoded.sparkSession, grid)
        with Scratch(encoded.sparkSession) as scratch:
            packed_df = build_segments(encoded, grid, scratch)
            lanes.write(packed_df, f"{path}/segments", "slot", **COMPACT_OPTIONS)
        segments = _read_segments(lanes, grid, path)
        if grid.is_routed:
            routing_table = routing.build_routing_table(segments, grid).repartition(
                *TILE_KEYS
            )
            lanes.write(routing_table, f"{path}/tickets", "slot", **LARGE_ROW_OPTIONS)
        return cls(grid, lanes, segments)._with_tickets(path)

    @classmethod
    def read(cls, spark: SparkSession, grid: TileGrid, path: str) -> TiledRatings:
        """Load tiled ratings stored by :meth:`write`."""
        lanes = _get_lane_buckets(spark, grid)
        return cls(grid, lanes, _read_segments(lanes, grid, path))._with_tickets(path)

    def train(self, factors: Factors, rule: UpdateRule, sub_epochs: range) -> Factors:
        """Run consecutive sub-epochs; ``t * num_blocks + s`` is stratum ``s`` of epoch ``t``."""
        (trained,) = self.snapshots(
            factors, [rule], sub_epochs.start, [sub_epochs.stop]
        )
        return trained

    def train_epoch(self, factors: Factors, rule: UpdateRule, epoch: int) -> Factors:
        """Run all strata of one epoch."""
        num_strata = self.grid.num_blocks
        return self.train(
            factors, rule, range(epoch * num_strata, (epoch + 1) * num_strata)
        )

    def snapshots(
        self,
        factors: Factors,
        rules: Sequence[UpdateRule],
        first: int,
        stops: Sequence[int],
    ) -> Iterator[Factors]:
        """Train each model with its rule from sub-epoch ``first``; yield factors before each stop.

        The wavefront continues through the ascending ``stops``, so they add no waves. Each snapshot
        is yielded once it is complete, and training pauses until the next one is requested. This
        lets the caller save or evaluate it, or close the iterator to stop the run early.
        """
        if max(stops, default=first) <= first or not self.grid.n_ratings:
            yield from [factors] * len(stops)
            return
        run = TrainingRun(self.grid.front, factors.ranks, rules, first, stops)
        if self.grid.in_strips:
            # Strata never overlap in a grid of strips, so training can resume from the snapshot.
            for start, stop in pairwise([first, *stops]):
                if stop > start:
                    factors = self._train_strips(
                        factors, replace(run, first=start, stops=[stop])
                    )
                yield factors
            return
        if self.grid.is_routed:
            run_wave = partial(self.run_wave, run)
            states = routing.train(
                factors.pieces, self.tickets, self.grid, run, run_wave
            )
        else:
            states = self._train_whole_chunks(factors.pieces, run)
        with closing(states):
            for pieces in states:
                yield replace(
                    factors, pieces=bind_to_session(pieces, factors.pieces.sparkSession)
                )

    def run_wave(self, run: TrainingRun, pieces: DataFrame, wave: int) -> DataFrame:
        """Return the factor pieces after training those scheduled for ``wave``."""
        stored = (
            self.segments if self.tickets is None else self.segments.union(self.tickets)
        )
        tiles = stored.filter(f"slot = {wave % run.front.waves_per_epoch}")
        return (
            self.lanes.meet(tiles, pieces.drop("finite"))
            .sortWithinPartitions("kind", "position")
            .mapInArrow(partial(kernel.train_tile, run=run, wave=wave), PIECE_SCHEMA)
        )

    def loss(self, factors: Factors) -> Loss:
        """Compute the squared-error loss over all ratings."""
        return self.losses([factors])[factors.chosen]

    def losses(self, states: Sequence[Factors]) -> list[Loss]:
        """Compute the loss of every model in each state. All states must hold the same models.

        Each pass over the ratings evaluates as many states as fit in a task.
        """
        batch_size = max(1, self.grid.max_width // sum(states[0].ranks))
        batches = (
            states[i : i + batch_size] for i in range(0, len(states), batch_size)
        )
        return [loss for batch in batches for loss in self._measure(batch)]

    def _with_tickets(self, path: str) -> TiledRatings:
        if not self.grid.is_routed:
            return self
        routing_table = self.lanes.read(f"{path}/tickets", kernel.STORED_SCHEMA, "slot")
        return replace(self, tickets=routing_table)

    def _dispatched(self, pieces: DataFrame, run: TrainingRun) -> DataFrame:
        def get_first_wave(side: int, chunk: int) -> list[int]:
            return [run.turns.start + run.front.band(side, chunk)]

        return self._addressed(pieces.select(*CONTENT_COLUMNS), get_first_wave, "due")

    def _train_strips(self, factors: Factors, run: TrainingRun) -> Factors:
        """Train strips. Waves read only due pieces, so each user vector moves once per stratum."""
        spark, (stop,) = self.lanes.spark, run.stops
        pending: dict[str, dict[int, DataFrame]] = {}
        snapshot_parts: dict[int, DataFrame] = {}
        initial_users = {
            run.turns.start
            + band: users.withColumn("due", expr(f"{run.turns.start + band}L"))
            for band, users in (factors.in_lanes or {}).items()
        }

        def write_pending(df: DataFrame, path: str) -> dict[int, DataFrame]:
            self.lanes.write(df, path, "due", **COMPACT_OPTIONS)
            table = self.lanes.read(path, PIECE_SCHEMA, "due")
            names = (
                name for name in list_names(spark, path) if name.startswith("due=")
            )
            pending[path] = {
                int(name.removeprefix("due=")): table.filter(name) for name in names
            }
            return pending[path]

        def pop_pending(due: int) -> DataFrame:
            parts = (x.pop(due) for x in (initial_users, *pending.values()) if due in x)
            return reduce(DataFrame.union, parts)

        def build_snapshot(bands: dict[int, DataFrame]) -> Factors:
            pieces = reduce(DataFrame.union, bands.values()).select(
                factors.pieces.columns
            )
            users = {band: df.filter(f"kind = {USER}") for band, df in bands.items()}
            pieces = bind_to_session(pieces, factors.pieces.sparkSession)
            return replace(factors, pieces=pieces, in_lanes=users)

        with Scratch(spark) as scratch:
            write_pending(
                bind_to_session(
                    self._dispatched(_get_pieces_to_move(factors), run), spark
                ),
                scratch.new_path(),
            )
            for completed, wave in enumerate(run.waves, start=1):
                written = write_pending(
                    self.run_wave(run, pop_pending(wave), wave), scratch.new_path()
                )
                if -stop in written:
                    snapshot_parts[wave % run.front.num_bands] = self.lanes.checkpoint(
                        written.pop(-stop)
                    )
                for path in [path for path, unread in pending.items() if not unread]:
                    del pending[path]
                    scratch.drop(path)
                log.info("trained %d of %d waves", completed, len(run.waves))
        return build_snapshot(snapshot_parts)

    def _train_whole_chunks(
        self, pieces: DataFrame, run: TrainingRun
    ) -> Iterator[DataFrame]:
        front = run.front
        waves = run.waves
        snapshot_parts = {stop: [] for stop in run.stops}
        pieces = self._dispatched(pieces, run)
        with Scratch(self.segments.sparkSession) as scratch:
            for completed in range(0, len(waves), WAVES_PER_CHECKPOINT):
                batch = waves[completed : completed + WAVES_PER_CHECKPOINT]
                pieces = reduce(partial(self.run_wave, run), batch, pieces)
                batch_stops = [
                    stop
                    for stop in run.stops
                    if {*batch} & {*front.waves(stop - 1, stop)}
                ]
                checkpoint = (
                    materialize(pieces) if batch_stops else scratch.keep_only(pieces)
                )
                pieces = checkpoint.filter("due >= 0")
                log.info("trained %d of %d waves", completed + len(batch), len(waves))
                for stop in batch_stops:
                    snapshot_parts[stop].append(checkpoint.filter(f"due = {-stop}"))
                    if run.last_wave(stop) in batch:
                        yield reduce(DataFrame.union, snapshot_parts.pop(stop))

    def _measure(self, states: Sequence[Factors]) -> list[Loss]:
        """Evaluate all tiles in parallel, replicating the vectors that a lane does not own."""
        front, ranks = self.grid.front, states[0].ranks

        def get_slots(side: int, chunk: int) -> Iterable[int]:
            return (
                [kernel.EVERY_SLOT]
                if side == front.lane_side
                else front.slots_of(side, chunk)
            )

        state_dfs = (
            _get_pieces_to_move(x).selectExpr(*CONTENT_COLUMNS, f"{n} AS state")
            for n, x in enumerate(states)
        )
        pieces = reduce(DataFrame.union, state_dfs)
        if self.grid.is_routed:
            # There are far more tiles than lanes, so repartition by tile for more parallelism.
            replicated = routing.replicate_vectors_to_tiles(
                pieces, self.tickets, self.grid, sum(ranks)
            )
            num_partitions = max(
                front.num_lanes, get_shuffle_partitions(self.segments.sparkSession)
            )
            df = self.segments.unionByName(replicated, allowMissingColumns=True)
            df = df.repartition(num_partitions, *TILE_KEYS)
        else:
            stored = self.segments
            for n, state in enumerate(states):
                for users in (state.in_lanes or {}).values():
                    users = users.selectExpr(
                        "*", f"{kernel.EVERY_SLOT} AS slot", f"{n} AS state"
                    )
                    users = users.drop("finite", "due")
                    stored = stored.unionByName(users, allowMissingColumns=True)
            df = self.lanes.meet(stored, self._addressed(pieces, get_slots, "slot"))
        compute_losses = partial(
            kernel.measure_tiles, ranks=ranks, n_states=len(states)
        )
        sorted_df = df.sortWithinPartitions(*TILE_KEYS, "kind", "state", "position")
        task_results = sorted_df.mapInArrow(
            compute_losses, kernel.LOSS_SCHEMA
        ).collect()
        # Sum in task order so that equal factors give identical losses, since callers compare them.
        totals = [sum(parts) for parts in zip(*(row.losses for row in task_results))]
        totals = totals or [0.0] * (2 * len(ranks) * len(states))
        return [*map(Loss, totals[::2], totals[1::2])]

    def _addressed(
        self,
        pieces: DataFrame,
        get_waves: Callable[[int, int], Iterable[int]],
        name: str,
    ) -> DataFrame:
        """Explode each piece into one row per wave in ``get_waves(side, chunk)``, with its lane."""
        front = self.grid.front

        def array_expr(elements: Iterable[str]) -> str:
            return f"array({', '.join(elements)})"

        def chunk_expr(side: int, chunk: int) -> str:
            waves = get_waves(side, chunk)
            return array_expr(
                f"struct({front.lane(side, chunk, wave)}, {wave})" for wave in waves
            )

        side_exprs = (
            map(partial(chunk_expr, side), range(len(front.starts[side])))
            for side in SIDES
        )
        destinations = array_expr(map(array_expr, side_exprs))
        return pieces.selectExpr(
            "*", f"inline({destinations}[kind][chunk]) AS (lane, {name})"
        )
