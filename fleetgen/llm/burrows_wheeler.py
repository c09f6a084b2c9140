"""Capped longest common prefix (LCP) arrays by backward extension on a Burrows-Wheeler transform.

This follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013). The text is treated as cyclic. Its symbols can be
bytes or other small non-negative integers, such as word IDs.
"""

import numpy as np

from fleetgen.llm.batches import lengths_to_offsets


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions, sorted by at least the first ``depth`` symbols.

    This suffices for backward extension to that depth. Each round packs several ranks into one key.
    """
    ranks = text.astype(np.int64)
    n_ranks = int(text.max()) + 1
    sorted_depth = 1
    while True:
        bits_per_rank = n_ranks.bit_length()
        n_packed = min(63 // bits_per_rank, -(-depth // sorted_depth))
        keys = ranks
        for step in range(1, n_packed):
            keys = (keys << bits_per_rank) | np.roll(ranks, -step * sorted_depth)
        suffix_array = np.argsort(keys)
        sorted_depth = sorted_depth * n_packed
        if sorted_depth >= depth:
            return suffix_array
        keys = keys[suffix_array]
        sorted_ranks = lengths_to_offsets(keys[1:] != keys[:-1])
        ranks[suffix_array], n_ranks = sorted_ranks, int(sorted_ranks[-1]) + 1


class BurrowsWheeler:
    """Run-length encoded Burrows-Wheeler transform: the symbol preceding each sorted suffix."""

    def __init__(self, text: np.ndarray, suffix_array: np.ndarray):
        bwt = text[suffix_array - 1]
        is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1]])
        self._run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        starts = np.flatnonzero(is_run_start)
        ends = np.append(starts[1:], len(text))
        by_symbol = np.argsort(bwt[starts], kind="stable")
        is_same_symbol = np.diff(bwt[starts][by_symbol]) == 0
        lf_offset = np.empty_like(starts)
        lf_offset[by_symbol] = (
            lengths_to_offsets((ends - starts)[by_symbol])[:-1] - starts[by_symbol]
        )
        prev_end = np.zeros_like(starts)
        next_start = np.full_like(starts, len(text))
        prev_runs = by_symbol[:-1][is_same_symbol]
        next_runs = by_symbol[1:][is_same_symbol]
        prev_end[next_runs], next_start[prev_runs] = ends[prev_runs], starts[next_runs]
        runs = np.column_stack([starts, ends, lf_offset, prev_end, next_start])
        self._runs = runs.astype(np.int32)

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint suffix array intervals to those of all their one-symbol left extensions.

        Within an interval, a symbol's first run gives its new lower bound and its last run gives
        the upper bound. The new intervals are also disjoint, so sorting pairs up their bounds.
        """
        first_run = self._run_at[lows]
        n_runs = self._run_at[highs - 1] - first_run + 1
        end_offsets = np.cumsum(n_runs)
        run_ids = np.arange(end_offsets[-1]) + np.repeat(
            first_run + n_runs - end_offsets, n_runs
        )
        start, end, lf_offset, prev_end, next_start = self._runs.take(run_ids, axis=0).T
        lows = np.repeat(lows, n_runs)
        highs = np.repeat(highs, n_runs)
        new_lows = (np.maximum(start, lows) + lf_offset)[prev_end <= lows]
        new_highs = (np.minimum(end, highs) + lf_offset)[next_start >= highs]
        return np.sort(new_lows), np.sort(new_highs)


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, threshold: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``threshold``.

    The intervals of all strings of the same length are extended together. The first interval to
    end at a boundary sets the LCP value there, and only those intervals are extended again. Values
    are assigned in increasing order, so any boundary left unset has an LCP of at least the cap.
    """
    bwt = BurrowsWheeler(text, suffix_array)
    lcp = np.full(len(text) + 1, threshold, np.int32)
    lcp[[0, -1]] = 0
    lows = np.array([0], np.int32)
    highs = np.array([len(text)], np.int32)
    for length in range(threshold):
        lows, highs = bwt.extend(lows, highs)
        is_unset = lcp[highs] == threshold
        lows, highs = lows[is_unset], highs[is_unset]
        lcp[highs] = length
        if not len(highs):
            break
    return lcp[:-1]


def window_equivalence_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Assign each position a class ID, shared by positions whose next ``length`` symbols match."""
    suffix_array = build_suffix_array(text, length)
    class_ids = np.empty(len(text), np.int64)
    class_ids[suffix_array] = (
        np.cumsum(build_lcp_array(text, suffix_array, length) < length) - 1
    )
    return class_ids
