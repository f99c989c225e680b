"""Per-update and per-epoch learning rate decay schedules. Epochs and steps are zero-based."""

# Offsets that keep each schedule's initial learning rates small.
PER_UPDATE_OFFSET = 1000
PER_EPOCH_OFFSET = 101


def rate_per_update(epoch: int, step, n_ratings: int, beta: float):
    """Return the learning rate for update ``step`` (a scalar, NumPy array or Column) in a block."""
    return (step + float(PER_UPDATE_OFFSET + epoch * n_ratings)) ** -beta


def rate_per_epoch(epoch: int, beta: float) -> float:
    """Return the learning rate shared by all updates in an epoch."""
    return float(PER_EPOCH_OFFSET + epoch) ** -beta
