"""Single-process reference implementations of the library's Spark computations."""

import math
from collections import Counter, defaultdict
from hashlib import md5

import numpy as np

from tests.datasets import CUTOFF, read_rows


def finite(value) -> bool:
    return value is not None and math.isfinite(value)


def read_usable_ratings(data_dir: str) -> list[tuple]:
    return [
        r for r in read_rows(data_dir, "ratings") if None not in r[:2] and finite(r[2])
    ]


def read_rating_triples(data_dir: str) -> list[tuple]:
    return [row[:3] for row in read_usable_ratings(data_dir)]


def split_at_cutoff(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    dated = [row for row in read_usable_ratings(data_dir) if row[3] is not None]
    return [r[:3] for r in dated if r[3] < CUTOFF], [
        r[:3] for r in dated if r[3] >= CUTOFF
    ]


def read_served_vectors(data_dir: str) -> dict[tuple, np.ndarray]:
    """Return the served model's valid vectors, keyed by (side, id)."""
    return {
        (side, key): np.array(vec)
        for side, table in (("W", "user_factors"), ("H", "item_factors"))
        for key, vec in read_rows(data_dir, table)
        if vec is not None and len(vec) == 8 and all(map(finite, vec))
    }


def filter_by_side(vectors: dict, side: str) -> dict[int, np.ndarray]:
    return {key: vec for (vec_side, key), vec in vectors.items() if vec_side == side}


def read_start_vectors(data_dir: str) -> dict[tuple, np.ndarray]:
    """Return the initial rank-3 vectors keyed by (side, id), with missing values set to zero."""
    cells = [("W", *row) for row in read_rows(data_dir, "w_cells")]
    cells += [
        ("H", item, factor, x) for factor, item, x in read_rows(data_dir, "h_cells")
    ]
    vectors = defaultdict(lambda: np.zeros(3))
    for side, key, factor, weight in cells:
        if 0 <= factor < 3 and finite(weight):
            vectors[side, key][factor] = weight
    return vectors


def to_weight_rows(vectors: dict) -> list[tuple]:
    return [
        (*key, f, x) for key, vec in vectors.items() for f, x in enumerate(vec.tolist())
    ]


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def rmse(ratings: list[tuple], vectors: dict) -> float:
    scorable = [r for r in ratings if ("W", r[0]) in vectors and ("H", r[1]) in vectors]
    return root_mean_square(
        v - np.dot(vectors["W", u], vectors["H", t]) for u, t, v in scorable
    )


def solve_ridge(observations: list[tuple], penalty: float) -> np.ndarray:
    """Return the x that minimizes ``sum((target - x @ features) ** 2) + penalty * |x| ** 2``."""
    features, targets = (np.array(part) for part in zip(*observations))
    n_features = features.shape[1]
    augmented = np.vstack([features, math.sqrt(penalty) * np.eye(n_features)])
    return np.linalg.lstsq(augmented, np.r_[targets, np.zeros(n_features)])[0]


def top_k_dot_products(
    queries: dict, candidates: dict, k: int, excluded=()
) -> list[tuple]:
    rows, excluded = [], set(excluded)
    for query, query_vec in queries.items():
        scores = {
            key: float(np.cumsum(np.multiply(query_vec, candidate_vec))[-1])
            for key, candidate_vec in candidates.items()
            if (query, key) not in excluded
        }
        top_keys = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        rows += [
            (query, rank, key, scores[key])
            for rank, key in enumerate(top_keys, start=1)
        ]
    return rows


def adapted_user_weights(data_dir: str) -> list[tuple]:
    """Apply one gradient step to the user's served vector for each new rating, in event order."""
    vectors = read_served_vectors(data_dir)
    counts = Counter()
    events = {event[0]: event[1:5] for event in read_rows(data_dir, "rating_events")}
    for user, item, kind, value in map(events.get, sorted(events)):
        if (
            kind == "set"
            and finite(value)
            and {("W", user), ("H", item)} <= vectors.keys()
        ):
            counts[user] += 1
            w, h = vectors["W", user], vectors["H", item]
            vectors["W", user] = w + 0.02 * (
                (value - w @ h) * h - 0.1 * w / counts[user]
            )
    return [
        (u, f, x, n)
        for u, n in counts.items()
        for f, x in enumerate(vectors["W", u].tolist())
    ]


class Descent:
    """Sequential gradient descent over all ratings, sorted by stratum, block and ``order``."""

    def __init__(
        self, ratings: list[tuple], config, start=None, order=lambda i, j: (i, j)
    ):
        self.ratings = ratings
        self.config = config
        self.order = order
        self.counts = Counter(
            key for u, t, _ in ratings for key in (("W", u), ("H", t))
        )
        self.index = {
            key: position
            for side in "WH"
            for position, key in enumerate(
                sorted(key for key in self.counts if key[0] == side)
            )
        }
        self.vectors = {
            key: self._clip(self._draw(key) if start is None else np.array(start[key]))
            for key in self.counts
        }

    def run(self) -> "Descent":
        for epoch in range(self.config.epochs):
            self.run_epoch(epoch)
        return self

    @np.errstate(all="ignore")
    def run_epoch(
        self, epoch: int, only_stratum: int | None = None, rate: float | None = None
    ):
        steps, reg = Counter(), self.config.reg_lambda
        for block, _, user, item, value in sorted(map(self._locate, self.ratings)):
            if only_stratum in (None, block[0]):
                lr = rate or self._rate(epoch, steps[block])
                w, h = self.vectors[user], self.vectors[item]
                error = value - w @ h
                w = self._clip(w + 2 * lr * (error * h - reg * w / self.counts[user]))
                h = self._clip(h + 2 * lr * (error * w - reg * h / self.counts[item]))
                self.vectors[user], self.vectors[item] = w, h
                steps[block] += 1

    @np.errstate(all="ignore")
    def losses(self) -> tuple[float, float]:
        """Return the squared error against per-cell rating sums and against individual ratings."""
        cells = Counter()
        for user, item, value in self.ratings:
            cells[user, item] += value
        predicted = {
            (u, t): self.vectors["W", u] @ self.vectors["H", t] for u, t in cells
        }
        return (
            float(
                sum((cells[u, t] - predicted[u, t]) ** 2 for u, t, _ in self.ratings)
            ),
            float(sum((value - predicted[u, t]) ** 2 for u, t, value in self.ratings)),
        )

    def _locate(self, rating: tuple) -> tuple:
        user, item = ("W", rating[0]), ("H", rating[1])
        i = self.index[user]
        j = self.index[item]
        num_blocks = self.config.num_blocks
        return (
            ((j - i) % num_blocks, i % num_blocks),
            self.order(i, j),
            user,
            item,
            rating[2],
        )

    def _rate(self, epoch: int, step: int) -> float:
        per_update = self.config.schedule == "per_update"
        iteration = (
            1000 + epoch * len(self.ratings) + step if per_update else 101 + epoch
        )
        return iteration**-self.config.beta

    def _draw(self, key: tuple) -> np.ndarray:
        prefix = f"{self.config.seed}:{key[0]}:{self.index[key]}"
        digests = (
            md5(f"{prefix}:{f}".encode()).hexdigest() for f in range(self.config.rank)
        )
        return np.array([int(digest[:8], 16) / 2**32 for digest in digests])

    def _clip(self, vector: np.ndarray) -> np.ndarray:
        return np.maximum(vector, 0) if self.config.nonnegative else vector
