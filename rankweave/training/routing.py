"""Training and evaluation for matrices with many chunks, with I/O proportional to the ratings.

Most users have few ratings, so they appear in only a few of the thousands of tiles. Each vector is
therefore stored in a timing :mod:`~rankweave.training.wheel` until the next wave that needs it. It
is sent once per epoch to each tile that uses it, so total transfers are at most twice the number of
ratings, regardless of the chunk count. See :mod:`rankweave.kernels.routing` for the routing table
that schedules these transfers.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from rankweave.kernels import routing as kernel
from rankweave.kernels.pieces import PIECE_SCHEMA
from rankweave.kernels.tiles import STORED_SCHEMA, TrainingRun
from rankweave.storage import Scratch, materialize
from rankweave.training.grid import TileGrid
from rankweave.training.wheel import TimingWheel


def build_routing_table(segments: DataFrame, grid: TileGrid) -> DataFrame:
    """Build the segments' routing table, scanning two epochs in reverse to find each next use."""
    front = grid.front
    uses = segments.mapInArrow(
        partial(kernel.list_uses, front=front), kernel.USES_SCHEMA
    )
    return (
        grid.by_page(uses)
        .withColumn(
            "turn", expr(f"explode(array(turn, turn + {front.waves_per_epoch}))")
        )
        .sortWithinPartitions("kind", desc("turn"), "chunk")
        .mapInArrow(partial(kernel.issue_tickets, front=front), STORED_SCHEMA)
    )


def train(
    pieces: DataFrame,
    routing_table: DataFrame,
    grid: TileGrid,
    run: TrainingRun,
    run_wave: Callable[[DataFrame, int], DataFrame],
) -> Iterator[DataFrame]:
    """Apply ``run_wave`` to the factor pieces due in each wave; yield a snapshot at each stop."""
    stop_by_last_wave = {run.last_wave(stop): stop for stop in run.stops}
    dispatched = (
        grid.by_page(routing_table.unionByName(pieces, allowMissingColumns=True))
        .sortWithinPartitions("kind")
        .mapInArrow(partial(kernel.dispatch, run=run), PIECE_SCHEMA)
    )
    with Scratch(routing_table.sparkSession) as scratch:
        wheel = TimingWheel(scratch, PIECE_SCHEMA)
        wheel.file(dispatched, run.waves.start)
        for wave in run.waves:
            if (due_pieces := wheel.take(wave)) is not None:
                wheel.file(run_wave(due_pieces, wave), wave + 1)
            if wave in stop_by_last_wave:
                yield materialize(wheel.take(-stop_by_last_wave[wave]))


def replicate_vectors_to_tiles(
    states: DataFrame, routing_table: DataFrame, grid: TileGrid, width: int
) -> DataFrame:
    """Copy to each tile only the vectors it uses, from pieces tagged with a ``state`` index."""
    return (
        grid.by_page(routing_table.unionByName(states, allowMissingColumns=True))
        .sortWithinPartitions("kind", "state")
        .mapInArrow(partial(kernel.fill_tickets, width=width), kernel.FILLED_SCHEMA)
    )
