"""Hyperparameters for a gradient descent training run."""

import math
from dataclasses import dataclass
from numbers import Integral, Real

from rankweave.functions.rates import rate_per_epoch, rate_per_update
from rankweave.kernels.sgd import UpdateRule

PER_UPDATE = "per_update"
PER_EPOCH = "per_epoch"
SCHEDULES = (PER_UPDATE, PER_EPOCH)
DEFAULT_SEED = 42


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters that fully determine a model, given the ratings and any initial factors.

    Attributes:
        rank: Number of latent factors per user and item.
        num_blocks: Number of blocks per side of the grid. It sets the order in which ratings are
            processed, so it affects the result. Parallelism depends on data size, not this value.
        epochs: Number of passes over the ratings; 0 returns the initial factors.
        beta: Decay exponent of the learning rate.
        reg_lambda: L2 regularization strength.
        schedule: Whether the learning rate decays after every update or once per epoch.
        nonnegative: Whether to constrain weights to be nonnegative.
        seed: Seed for random initialization and shuffling.
        shuffled: Process the rows and columns of a block in a seeded random order instead of by
            id. Useful when ids correlate with time or popularity.
    """

    rank: int
    num_blocks: int
    epochs: int
    beta: float
    reg_lambda: float
    schedule: str = PER_UPDATE
    nonnegative: bool = False
    seed: int = DEFAULT_SEED
    shuffled: bool = False

    def __post_init__(self):
        for name, minimum in (
            ("rank", 1),
            ("num_blocks", 1),
            ("epochs", 0),
            ("seed", 0),
        ):
            value = getattr(self, name)
            if not isinstance(value, Integral) or value < minimum:
                raise ValueError(
                    f"{name} must be an integer of at least {minimum}, not {value!r}"
                )
        for name in ("beta", "reg_lambda"):
            value = getattr(self, name)
            if not isinstance(value, Real) or not 0 <= value < math.inf:
                raise ValueError(
                    f"{name} must be finite and not negative, not {value!r}"
                )
        if self.schedule not in SCHEDULES:
            raise ValueError(
                f"schedule must be one of {SCHEDULES}, not {self.schedule!r}"
            )

    @property
    def sub_epochs(self) -> int:
        """The total number of sub-epochs. Each epoch has one sub-epoch per stratum."""
        return self.epochs * self.num_blocks

    @property
    def epoch_ends(self) -> range:
        """The cumulative sub-epoch count at the end of each epoch."""
        return range(self.num_blocks, self.sub_epochs + 1, self.num_blocks)

    @property
    def order_seed(self) -> int | None:
        """The seed for the processing order, or None if shuffling is disabled."""
        return self.seed if self.shuffled else None

    def update_rule(self, n_ratings: int) -> UpdateRule:
        """Build the SGD update rule for a matrix with ``n_ratings`` ratings."""
        beta = self.beta
        per_update = self.schedule == PER_UPDATE

        def get_learning_rate(epoch, steps):
            if per_update:
                return rate_per_update(epoch, steps, n_ratings, beta)
            return rate_per_epoch(epoch, beta)

        return UpdateRule(get_learning_rate, self.reg_lambda, self.nonnegative)
