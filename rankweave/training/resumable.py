"""Checkpointed training runs that can be resumed by another Spark application.

A run's folder holds the tiled ratings and one version of the factors per checkpoint. A checkpoint
is committed only once it is fully written, so the run can be killed safely at any time. Checkpoints
are snapshots of the running wavefront, so they add no waves.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from rankweave.errors import ResumeError
from rankweave.jvm import bind_to_session
from rankweave.model import FactorModel
from rankweave.operators.indexing import IdIndex
from rankweave.session import run_concurrently, with_settings
from rankweave.sources.versions import Version, VersionedFolder
from rankweave.training.config import TrainingConfig
from rankweave.training.factors import Factors, Loss
from rankweave.training.grid import TileGrid, TileLimits
from rankweave.training.sgd import initialize_factors
from rankweave.training.tiles import LARGE_ROW_OPTIONS, TiledRatings

TILES_TABLE = "tiles"
# Increment whenever the storage format of tiles or factor pieces changes.
LAYOUT_VERSION = 3
SAVE_SETTINGS = {**LARGE_ROW_OPTIONS, "spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class SavedRun:
    """A training run whose ratings, parameters, factors and progress are stored in one folder."""

    folder: VersionedFolder
    config: TrainingConfig
    tiles: TiledRatings
    fingerprint: str

    @classmethod
    def begin(
        cls,
        ratings: DataFrame,
        config: TrainingConfig,
        path: str,
        initial_model: FactorModel | None = None,
        limits: TileLimits = TileLimits(),
    ) -> SavedRun:
        """Initialize a run in ``path``, or reopen it if an earlier attempt already did so.

        ``initial_model`` and ``limits`` are used only when the run is first initialized.
        """
        folder = VersionedFolder(ratings.sparkSession, path)
        fingerprint = _compute_fingerprint(ratings)
        if folder.latest() is None:
            index = IdIndex.of(ratings)
            grid = TileGrid.covering(index, config, limits)
            metadata = {
                "config": asdict(config),
                "grid": asdict(grid),
                "ratings": fingerprint,
            }
            encoded = index.encode(ratings)
            with folder.draft(
                sub_epochs_done=0, layout=LAYOUT_VERSION, **metadata
            ) as version:
                _, factors = run_concurrently(
                    folder.spark,
                    lambda: TiledRatings.write(
                        encoded, grid, version.location(TILES_TABLE)
                    ),
                    lambda: initialize_factors(index, grid, [config], initial_model),
                )
                version.write("pieces", _with_save_settings(factors.pieces))
        run = cls.open(ratings.sparkSession, config, path)
        if run.fingerprint != fingerprint:
            raise ResumeError(f"the run in {path} was begun on other ratings")
        return run

    @classmethod
    def open(cls, spark: SparkSession, config: TrainingConfig, path: str) -> SavedRun:
        """Open an existing run from its folder; ``config`` must match the saved configuration."""
        folder = VersionedFolder(spark, path)
        if (setup := _find_setup_version(folder)) is None:
            raise ResumeError(f"there is no saved run in {path}")
        if setup.info.get("layout") != LAYOUT_VERSION:
            raise ResumeError(
                f"the run in {path} was saved by another release of this library"
            )
        if setup.info["config"] != asdict(config):
            raise ResumeError(
                f"the run in {path} has other parameters: {setup.info['config']}"
            )
        tiles = TiledRatings.read(
            spark, TileGrid(**setup.info["grid"]), setup.location(TILES_TABLE)
        )
        return cls(folder, config, tiles, setup.info["ratings"])

    @property
    def sub_epochs_done(self) -> int:
        """The number of sub-epochs completed as of the latest checkpoint."""
        return self.folder.current().info["sub_epochs_done"]

    def advance(
        self, until: int | None = None, checkpoint_interval: int | None = None
    ) -> Factors:
        """Resume from the latest checkpoint and train up to sub-epoch ``until``, or to the end.

        Factors are checkpointed every ``checkpoint_interval`` sub-epochs (once per epoch by
        default) and before returning.
        """
        grid = self.tiles.grid
        total = self.config.sub_epochs
        until = total if until is None else min(until, total)
        checkpoint_interval = checkpoint_interval or grid.num_blocks
        rule = self.config.update_rule(grid.n_ratings)
        checkpoint = self.folder.current()
        factors = self._factors_in(checkpoint)
        completed = checkpoint.info["sub_epochs_done"]
        stops = [
            min(start + checkpoint_interval, until)
            for start in range(completed, until, checkpoint_interval)
        ]
        with closing(
            self.tiles.snapshots(factors, [rule], completed, stops)
        ) as snapshots:
            for stop, factors in zip(stops, snapshots, strict=True):
                pieces = _with_save_settings(factors.require_finite().pieces)
                self.folder.publish({"pieces": pieces}, sub_epochs_done=stop)
        return factors

    def losses(self, every_epoch: bool = True) -> tuple[list[Loss], Loss]:
        """Return each completed epoch's loss (if ``every_epoch``) and the latest checkpoint's loss.

        Checkpoints are evaluated together, so the history is complete even after interruptions.
        """
        checkpoints = {
            version.info["sub_epochs_done"]: version
            for version in self.folder.history()
        }
        completed = max(checkpoints)
        epoch_ends = [
            end for end in self.config.epoch_ends if every_epoch and end <= completed
        ]
        if missing := [end for end in epoch_ends if end not in checkpoints]:
            raise ResumeError(
                f"{self.folder.root} has no saves after the sub-epochs {missing}"
            )
        states = [
            self._factors_in(checkpoints[stop])
            for stop in sorted({*epoch_ends, completed})
        ]
        losses = self.tiles.losses(states)
        return losses[: len(epoch_ends)], losses[-1]

    def _factors_in(self, checkpoint: Version) -> Factors:
        return Factors(checkpoint.read("pieces"), self.tiles.grid, (self.config.rank,))


def load_saved_config(spark: SparkSession, path: str) -> TrainingConfig | None:
    """Return the configuration of the run saved in ``path``, or None if there is no run."""
    setup = _find_setup_version(VersionedFolder(spark, path))
    return None if setup is None else TrainingConfig(**setup.info["config"])


def _with_save_settings(pieces: DataFrame) -> DataFrame:
    """Bind the factor pieces to a session that writes them as compactly as wave output."""
    return bind_to_session(pieces, with_settings(pieces.sparkSession, SAVE_SETTINGS))


def _find_setup_version(folder: VersionedFolder) -> Version | None:
    return next(
        (v for v in folder.history() if v.info.get("sub_epochs_done") == 0), None
    )


def _compute_fingerprint(ratings: DataFrame) -> str:
    checksum = "sum(CAST(xxhash64(user_id, item_id, rating) AS decimal(28, 0)))"
    return ratings.selectExpr(
        f"concat_ws(':', string(count(*)), string({checksum}))"
    ).first()[0]
