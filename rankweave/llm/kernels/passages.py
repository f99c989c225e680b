"""Compact window generation for token sequences and verification of long candidate passages."""

from collections.abc import Iterator

import numpy as np

from rankweave.llm.kernels.runs import merge_spans, owners

# An odd multiplier permutes positions reversibly, which keeps trees over equal tokens balanced.
PERMUTATION_MULTIPLIER = 0x9E3779B1
INVERSE_PERMUTATION_MULTIPLIER = pow(PERMUTATION_MULTIPLIER, -1, 2**32)


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return ``function``, ``left``, ``center`` and ``right`` for each compact window.

    Windows are Cartesian tree nodes spanning at least ``min_length`` tokens, with one tree per
    text and row of ``hashes``. A node is the minimum hash in ``[left, right)``, and its children
    are the ranges on either side. That hash is the min-hash of every subsequence of the range that
    contains ``center``, so each subsequence of at least ``min_length`` tokens belongs to exactly
    one window per hash function.
    """
    n_tokens = hashes.shape[1]
    positions = np.arange(n_tokens) - offsets[owners(offsets)]
    keys = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    keys[:-1].reshape(hashes.shape).view("<u4")[:, ::2] = positions.astype(
        "u4"
    ) * np.uint32(PERMUTATION_MULTIPLIER)
    row_offsets = np.arange(len(hashes))[:, None] * n_tokens
    left = (row_offsets + offsets[:-1]).ravel()
    right = (row_offsets + offsets[1:]).ravel()
    text_starts = left
    levels = [np.zeros((3, 0), np.int64)]
    while len(active := np.flatnonzero(right - left >= min_length)):
        left = left[active]
        right = right[active]
        text_starts = text_starts[active]
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], _interleave(left, right))[
            ::2
        ]
        center = text_starts + min_keys.astype(np.uint32) * np.uint32(
            INVERSE_PERMUTATION_MULTIPLIER
        )
        levels.append(np.array([left, center, right]))
        left = _interleave(left, center + 1)
        right = _interleave(center, right)
        text_starts = text_starts.repeat(2)
    windows = np.hstack(levels)
    function_ids = windows[1] // max(1, n_tokens)
    return np.vstack([function_ids, windows - function_ids * n_tokens])


def find_overlaps(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal spans covered by at least ``min_depth`` intervals of the same group.

    Returns the group, start and end of each span.
    """
    # Pack the group into the high bits so that a single sweep handles all groups.
    starts, ends = (np.sort(groups << 32 | edges) for edges in (starts, ends))
    starts = starts[min_depth - 1 :]
    ends = ends[: len(starts)]
    starts, ends = merge_spans(starts[starts < ends], ends[starts < ends])
    return starts >> 32, starts % 2**32, ends % 2**32


def find_similar_passages(
    target: np.ndarray, source: np.ndarray, min_length: int, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, similarity)`` for disjoint target passages similar to a source passage.

    A passage has at least ``min_length`` tokens, starts and ends with a shared token, and has a
    Jaccard similarity of at least ``threshold``. The widest candidate span is tried first, and a
    span that fails is split at its longest gap.
    """
    vocabulary, codes = np.unique(np.concatenate([target, source]), return_inverse=True)
    target, source = codes[: len(target)], codes[len(target) :]

    def to_vocab_mask(tokens: np.ndarray) -> np.ndarray:
        return np.bincount(tokens, minlength=len(vocabulary)) > 0

    in_source = to_vocab_mask(source)[target]
    pending = [(0, len(target))]
    while pending:
        low, high = pending.pop()
        if (
            high - low < min_length
            or in_source[low:high].sum() < threshold * min_length
        ):
            continue
        start, end = (
            low + edge for edge in _max_scoring_span(in_source[low:high], threshold)
        )
        pending += [(low, start), (end, high)]
        if end - start < min_length:
            continue
        target_mask = to_vocab_mask(target[start:end])
        source_mask = to_vocab_mask(
            source[slice(*_max_scoring_span(target_mask[source], threshold))]
        )
        similarity = np.count_nonzero(target_mask & source_mask) / np.count_nonzero(
            target_mask | source_mask
        )
        shared = start + np.flatnonzero(source_mask[target[start:end]])
        first, last = int(shared[0]), int(shared[-1]) + 1
        if (first, last) != (start, end):
            pending += [(start, first), (first, last), (last, end)]
        elif similarity >= threshold:
            yield start, end, similarity
        elif len(shared) > 1:
            gaps = np.diff(shared)
            split_at = (
                int(shared[gaps.argmax() + 1]) if gaps.max() > 1 else (start + end) // 2
            )
            pending += [(start, split_at), (split_at, end)]


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    result = np.empty(2 * len(first), first.dtype)
    result[::2], result[1::2] = first, second
    return result


def _max_scoring_span(is_shared: np.ndarray, penalty: float) -> tuple[int, int]:
    """Return the maximum-sum span, scoring shared tokens as 1 and others as ``-penalty``."""
    prefix_sums = np.concatenate([[0], np.where(is_shared, 1, -penalty).cumsum()])
    end = int(np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums)))
    return int(prefix_sums[: end + 1].argmin()), end
