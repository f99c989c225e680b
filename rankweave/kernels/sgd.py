"""SGD updates, applied in the order given by :mod:`rankweave.kernels.schedule`.

For a rating ``v`` with vectors ``w`` and ``h``, counts ``n_i`` and ``n_j`` and learning rate
``r``::

    e  = v - dot(w, h)
    w += 2r(e * h - reg_lambda * w / n_i)
    h += 2r(e * w - reg_lambda * h / n_j)      using the updated w and the original e
"""

import struct
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

# Sequential update loop. Lines with {f} repeat per factor; {w} and {h} list the factor variables.
CHAIN_LOOP_TEMPLATE = """
def follow(visits, memory, load, store):
    held = None
    for user, item, error, gain, user_decay, item_decay in visits:
        if item != held:
            if held is not None:
                store(memory, held, {h})
            {h} = load(memory, held := item)
        {w} = load(memory, user)
        error -= w{f} * h{f}
        pull = gain * error
        w{f} = {clip}(user_decay * w{f} + pull * h{f}{floor})
        h{f} = {clip}(item_decay * h{f} + pull * w{f}{floor})
        store(memory, user, {w})
    store(memory, held, {h})
"""


@dataclass(frozen=True)
class UpdateRule:
    """The learning rate ``rate(epoch, steps)``, regularization and optional clipping at zero.

    A model that shares a run with longer-training models is frozen from epoch ``epochs`` onwards.
    """

    rate: Callable[[int, np.ndarray], np.ndarray | float]
    reg_lambda: float
    nonnegative: bool = False
    epochs: float = float("inf")


class Visits(NamedTuple):
    """Per-visit inputs to the SGD update.

    Attributes:
        users, items: Row indices into the matrix of vectors.
        ratings: The rating ``v``.
        gains: The step size ``2r``.
        user_decays, item_decays: ``1 - 2r * reg_lambda / n_i`` and ``1 - 2r * reg_lambda / n_j``.
    """

    users: np.ndarray
    items: np.ndarray
    ratings: np.ndarray
    gains: np.ndarray
    user_decays: np.ndarray
    item_decays: np.ndarray


def apply_updates(
    vectors: np.ndarray, visits: Visits, bounds: np.ndarray, nonnegative: bool
) -> None:
    """Update a contiguous matrix of user and item vectors in place, stage by stage."""
    in_chain = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    chain_visits = Visits(*(field[in_chain] for field in visits))
    updaters = _make_chain_updater(
        vectors, chain_visits, nonnegative
    ), _make_level_updater(vectors, visits, nonnegative)
    for stage, (start, end) in enumerate(pairwise(bounds.tolist())):
        if end > start:
            updaters[stage % 2](start, end)


def _make_level_updater(
    vectors: np.ndarray, visits: Visits, nonnegative: bool
) -> Callable[[int, int], None]:
    """Return a vectorized updater, which is safe because visits in a level share no vectors."""
    rank = vectors.shape[1]
    # NumPy scatters whole vectors much faster as opaque values than as rows.
    void_dtype = np.dtype((np.void, vectors[0].nbytes))
    ones = np.ones((rank, 1))
    scatter = vectors.view(void_dtype).put
    gather = vectors.take
    ratings, gains, user_decays, item_decays = (field[:, None] for field in visits[2:])

    def update_level(start: int, end: int) -> None:
        level = slice(start, end)
        users = visits.users[level]
        items = visits.items[level]
        w, h = gather(users, 0), gather(items, 0)
        scaled_error = (gains[level] * (ratings[level] - (w * h).dot(ones))).repeat(
            rank, 1
        )
        w *= user_decays[level]
        w += scaled_error * h
        if nonnegative:
            np.maximum(w, 0.0, out=w)
        h *= item_decays[level]
        h += scaled_error * w
        if nonnegative:
            np.maximum(h, 0.0, out=h)
        scatter(users, w.view(void_dtype))
        scatter(items, h.view(void_dtype))

    return update_level


def _make_chain_updater(
    vectors: np.ndarray, visits: Visits, nonnegative: bool
) -> Callable[[int, int], None]:
    """Return a sequential updater that shares the matrix buffer, avoiding copies between stages."""
    rank = vectors.shape[1]
    chain_loop = _compile_chain_loop(rank, nonnegative)
    layout = struct.Struct(f"{rank}d")
    byte_offset_visits = visits._replace(
        users=visits.users * layout.size, items=visits.items * layout.size
    )
    pending = zip(*map(memoryview, byte_offset_visits))
    buffer = memoryview(vectors).cast("B")

    def update_chain(start: int, end: int) -> None:
        chain_loop(
            islice(pending, end - start), buffer, layout.unpack_from, layout.pack_into
        )

    return update_chain


def _compile_chain_loop(rank: int, nonnegative: bool) -> Callable:
    """Compile the sequential update loop, unrolled for ``rank`` factors.

    Keeping each weight in a local variable is twice as fast as looping over the weights.
    """
    fields = {side: "".join(f"{side}{f}," for f in range(rank)) for side in "wh"}
    fields["clip"], fields["floor"] = ("max", ", 0.0") if nonnegative else ("", "")
    lines = [
        line.format(f=f, **fields)
        for line in CHAIN_LOOP_TEMPLATE.splitlines()
        for f in range(rank if "{f}" in line else 1)
    ]
    exec("\n".join(lines), namespace := {})
    return namespace["follow"]
