"""Entry points for training with stratified gradient descent. All expect valid ratings.

A run is warm-started from ``initial_model``, with zero vectors for missing ids. Without an initial
model, it starts from seeded random factors.
"""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr

from rankweave.functions.vectors import seeded_vector
from rankweave.kernels.sgd import UpdateRule
from rankweave.model import FactorModel
from rankweave.operators.factors import dense_vectors
from rankweave.operators.indexing import IdIndex
from rankweave.session import run_concurrently
from rankweave.storage import Scratch
from rankweave.training.config import TrainingConfig
from rankweave.training.factors import Factors, Loss
from rankweave.training.grid import TileGrid, TileLimits
from rankweave.training.tiles import TiledRatings


class ConvergenceStep(NamedTuple):
    """Metrics for one epoch of :func:`fit_to_convergence`."""

    epoch: int
    row_loss: float
    converged: bool


class AdaptiveStep(NamedTuple):
    """Metrics for one epoch of :func:`fit_adaptively`; ``row_loss`` is the best loss so far."""

    epoch: int
    rate: float
    accepted: bool
    row_loss: float


def initialize_factors(
    index: IdIndex,
    grid: TileGrid,
    configs: Sequence[TrainingConfig],
    initial_model: FactorModel | None,
) -> Factors:
    """Build and pack the initial factors, concatenating one model per config."""
    ranks = (config.rank for config in configs)
    return Factors.pack(initialize_vectors(index, configs, initial_model), grid, *ranks)


def initialize_vectors(
    index: IdIndex, configs: Sequence[TrainingConfig], initial_model: FactorModel | None
) -> DataFrame:
    """Return the index with a ``vec`` column of initial weights, concatenated across configs."""

    def build_weights(config: TrainingConfig) -> Column:
        if initial_model is None:
            return seeded_vector(config.seed, "side", "idx", config.rank)
        if initial_model.rank != config.rank:
            raise ValueError(
                f"the start has rank {initial_model.rank}, but the run has rank {config.rank}"
            )
        return expr(
            "transform(vec, x -> greatest(x, 0D))" if config.nonnegative else "vec"
        )

    ids = (
        index.ids
        if initial_model is None
        else dense_vectors(index, initial_model.without_damaged())
    )
    return ids.withColumn("vec", concat(*map(build_weights, configs)))


def fit(
    ratings: DataFrame,
    config: TrainingConfig,
    initial_model: FactorModel | None = None,
    limits: TileLimits = TileLimits(),
) -> Factors:
    """Train for ``config.epochs`` epochs."""
    with _prepare_training(ratings, config, initial_model, limits) as (
        tiles,
        factors,
        rule,
    ):
        return tiles.train(factors, rule, range(config.sub_epochs)).require_finite()


def fit_stratum(
    ratings: DataFrame,
    config: TrainingConfig,
    initial_model: FactorModel | None,
    epoch: int,
    stratum: int,
    limits: TileLimits = TileLimits(),
) -> Factors:
    """Train one stratum at the learning rates of ``epoch``. Ids not rated in it are unchanged."""
    if epoch < 0 or not 0 <= stratum < config.num_blocks:
        raise ValueError(
            f"{config.num_blocks} blocks have no stratum {stratum} in epoch {epoch}"
        )
    sub_epoch = epoch * config.num_blocks + stratum
    with _prepare_training(ratings, config, initial_model, limits) as (
        tiles,
        factors,
        rule,
    ):
        return tiles.train(
            factors, rule, range(sub_epoch, sub_epoch + 1)
        ).require_finite()


def fit_with_losses(
    ratings: DataFrame,
    config: TrainingConfig,
    initial_model: FactorModel | None = None,
    limits: TileLimits = TileLimits(),
    every_epoch: bool = True,
) -> tuple[Factors, list[Loss], Loss]:
    """Train like :func:`fit`; also return per-epoch losses (if ``every_epoch``) and the final loss.

    Training does not pause for evaluation. A snapshot is taken at the end of each epoch, and the
    snapshots are evaluated together afterwards.
    """
    epoch_ends = config.epoch_ends if every_epoch else []
    with _prepare_training(ratings, config, initial_model, limits) as (
        tiles,
        factors,
        rule,
    ):
        states = list(
            tiles.snapshots(factors, [rule], 0, epoch_ends or [config.sub_epochs])
        )
        losses = tiles.losses(states)
    for state, loss in zip(states, losses):
        state.require_finite(loss)
    return states[-1], losses[: len(epoch_ends)], losses[-1]


def fit_to_convergence(
    ratings: DataFrame,
    config: TrainingConfig,
    initial_model: FactorModel | None = None,
    loss_ratio: float = 0.9,
    limits: TileLimits = TileLimits(),
) -> tuple[Factors, list[ConvergenceStep]]:
    """Train for up to ``config.epochs`` epochs with early stopping.

    Training stops once an epoch's loss is at least ``loss_ratio`` times the previous loss. Each
    epoch is evaluated from its snapshot after the next has already started, so the wavefront never
    drains. Updates made after the last snapshot are discarded.
    """
    with _prepare_training(ratings, config, initial_model, limits) as (
        tiles,
        factors,
        rule,
    ):
        prev_loss, history = tiles.loss(factors).row_loss, []
        with closing(
            tiles.snapshots(factors, [rule], 0, config.epoch_ends)
        ) as snapshots:
            for epoch, factors in enumerate(snapshots):
                factors.require_finite(loss := tiles.loss(factors))
                row_loss = loss.row_loss
                history.append(
                    ConvergenceStep(epoch, row_loss, row_loss >= loss_ratio * prev_loss)
                )
                if history[-1].converged:
                    break
                prev_loss = row_loss
        return factors, history


def fit_adaptively(
    ratings: DataFrame,
    config: TrainingConfig,
    initial_model: FactorModel | None = None,
    rate: float = 0.05,
    growth_factor: float = 1.05,
    decay_factor: float = 0.5,
    limits: TileLimits = TileLimits(),
) -> tuple[Factors, list[AdaptiveStep]]:
    """Train with an adaptive (bold driver) learning rate instead of the schedule in ``config``.

    An epoch that lowers the loss is accepted and multiplies the rate by ``growth_factor``. Any
    other epoch, including one that diverges, is rolled back and multiplies it by ``decay_factor``.
    """
    with _prepare_training(ratings, config, initial_model, limits) as (
        tiles,
        best_factors,
        _,
    ):
        best_loss, history = tiles.loss(best_factors).row_loss, []
        for epoch in range(config.epochs):
            rule = UpdateRule(
                lambda *_, fixed=rate: fixed, config.reg_lambda, config.nonnegative
            )
            candidate = tiles.train_epoch(best_factors, rule, epoch)
            candidate_loss = tiles.loss(candidate).row_loss
            accepted = candidate_loss < best_loss
            if accepted:
                best_factors, best_loss = candidate, candidate_loss
            history.append(AdaptiveStep(epoch, rate, accepted, best_loss))
            rate *= growth_factor if accepted else decay_factor
        return best_factors, history


@contextmanager
def _prepare_training(
    ratings: DataFrame,
    config: TrainingConfig,
    initial_model: FactorModel | None,
    limits: TileLimits,
) -> Iterator[tuple[TiledRatings, Factors, UpdateRule]]:
    index = IdIndex.of(ratings)
    grid = TileGrid.covering(index, config, limits)
    with Scratch(ratings.sparkSession) as scratch:
        tiles, factors = run_concurrently(
            ratings.sparkSession,
            lambda: TiledRatings.write(index.encode(ratings), grid, scratch.new_path()),
            lambda: initialize_factors(index, grid, [config], initial_model),
        )
        yield tiles, factors, config.update_rule(index.n_ratings)
