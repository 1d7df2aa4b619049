"""Bin packing by bin completion (Korf, 2002), on a histogram of item lengths.

Items of equal length are interchangeable, so a packing is a list of bin patterns (`Filling`), each
with the number of bins that use it. Problem size thus depends on bin capacity, not corpus size.

The branch-and-bound search fills one bin at a time, starting from the longest remaining item. It
tries only undominated patterns, fullest first, and prunes a branch once a bound on wasted space
shows that it cannot beat the incumbent. Best-fit decreasing provides the initial incumbent, and
later ones by completing partial packings.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_HEURISTIC_INTERVAL = 64

type Filling = tuple[int, ...]
type Bins = list[tuple[Filling, int]]


class Packing(NamedTuple):
    """Bin patterns with their bin counts, and whether the packing is proven optimal."""

    bins: Bins
    is_optimal: bool


def count_bins(bins: Bins) -> int:
    """Return the total number of bins in a packing."""
    return sum(repeats for _, repeats in bins)


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bins needed, given item `counts` by length up to the capacity.

    Each item longer than half the capacity needs a separate bin. The remaining space in those bins
    is wasted unless there are enough short items to fill it (Martello and Toth, 1990).
    """
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    short = lengths[: (capacity + 1) // 2]
    waste = np.cumsum(short * (counts[capacity - short] - counts[short])).max()
    return -(-int(lengths @ counts + waste) // capacity)


def best_fit_decreasing(counts: np.ndarray) -> Bins:
    """Assign each item, longest first, to the fullest bin that can fit it."""
    capacity = len(counts) - 1
    by_space: dict[int, Bins] = defaultdict(list, {capacity: [((), int(counts.sum()))]})
    space_bitset = 1 << capacity
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            feasible = space_bitset >> length
            space = length + (feasible & -feasible).bit_length() - 1
            pattern, n_bins = by_space[space].pop()
            per_bin = min(space // length, remaining)
            n_used = min(n_bins, remaining // per_bin)
            remaining -= n_used * per_bin
            if n_used < n_bins:
                by_space[space].append((pattern, n_bins - n_used))
            elif not by_space[space]:
                space_bitset ^= 1 << space
            by_space[space - per_bin * length].append(
                (pattern + (length,) * per_bin, n_used)
            )
            space_bitset |= 1 << space - per_bin * length
    return [group for groups in by_space.values() for group in groups if group[0]]


def pack(counts: np.ndarray, max_steps: int = 4000) -> Packing:
    """Pack `counts[length]` items of each positive length into bins of size `len(counts) - 1`.

    The result is never worse than best-fit decreasing. It is optimal unless the search first
    exhausts its budget of `max_steps` patterns.
    """
    search = _BinCompletionSearch(counts, max_steps)
    best = best_fit_decreasing(counts)
    min_bins = lower_bound(counts)
    best_n = count_bins(best)
    path = []
    branches = [search.branches()]
    while branches and best_n > min_bins and search.steps_left > 0:
        if len(path) == len(branches):
            search.take(*path.pop(), sign=-1)
        if (branch := next(branches[-1], None)) is None:
            branches.pop()
            continue
        path.append(branch)
        search.take(*branch)
        remaining_bound = lower_bound(search.counts)
        if search.n_bins + remaining_bound >= best_n:
            continue
        if remaining_bound == 0 or search.steps_left % _HEURISTIC_INTERVAL == 0:
            candidate = path + best_fit_decreasing(search.counts)
            if count_bins(candidate) < best_n:
                best, best_n = candidate, count_bins(candidate)
        if remaining_bound:
            branches.append(search.branches())
    merged = Counter()
    for pattern, repeats in best:
        merged[pattern] += repeats
    return Packing(
        sorted(merged.items(), reverse=True),
        best_n == min_bins or search.steps_left > 0,
    )


class _BinCompletionSearch:
    """Search state that tracks the remaining items and generates branches for the next bin."""

    def __init__(self, counts: np.ndarray, max_steps: int) -> None:
        self.counts = counts.copy()
        self.n_bins = 0
        self.steps_left = max_steps

    def take(self, pattern: Filling, repeats: int, sign: int = 1) -> None:
        """Fill `repeats` bins with `pattern`, or undo that when `sign` is -1."""
        np.subtract.at(self.counts, list(pattern), sign * repeats)
        self.n_bins += sign * repeats

    def branches(self) -> Iterator[tuple[Filling, int]]:
        """Yield each undominated pattern, first with its maximum repeat count and then with 1."""
        available = {length: n for length, n in enumerate(self.counts.tolist()) if n}
        longest = max(available)
        available[longest] -= 1
        space = len(self.counts) - 1 - longest
        available = {
            length: n for length, n in available.items() if n and length <= space
        }
        for completion in _enumerate_fillings(available, space):
            self.steps_left -= 1
            if self.steps_left < 0:
                return
            if not _is_dominated(completion, available, space):
                pattern = (longest, *completion)
                max_repeats = min(
                    int(self.counts[length]) // n
                    for length, n in Counter(pattern).items()
                )
                yield from (
                    (pattern, repeats) for repeats in dict.fromkeys((max_repeats, 1))
                )


def _enumerate_fillings(available: dict[int, int], space: int) -> Iterator[Filling]:
    """Yield all patterns that fit in `space`, by descending total and then longest item.

    The keys of `available` must be in ascending order of length.
    """
    lengths = list(available)
    # Subset-sum bitsets: bit s of sums[i] is set if items of the first i lengths can sum to s.
    sums, space_mask = [1], (2 << space) - 1
    for length in lengths:
        reachable = sums[-1]
        for _ in range(min(available[length], space // length)):
            reachable |= (reachable << length) & space_mask
        sums.append(reachable)

    def find_subsets(target: int, n_lengths: int) -> Iterator[Filling]:
        if target == 0:
            yield ()
            return
        for index in reversed(range(n_lengths)):
            if not sums[index + 1] >> target & 1:
                return
            length = lengths[index]
            for n in range(min(available[length], target // length), 0, -1):
                if sums[index] >> (remainder := target - n * length) & 1:
                    yield from (
                        (length,) * n + tail for tail in find_subsets(remainder, index)
                    )

    for target in range(space, -1, -1):
        yield from find_subsets(target, len(lengths))


def _is_dominated(pattern: Filling, available: dict[int, int], space: int) -> bool:
    """Check whether an unused item can be added to the pattern or replace shorter items in it."""
    slack = space - sum(pattern)
    used = Counter(pattern)
    single_sums = multi_sums = 0
    for length in pattern:
        multi_sums |= (single_sums | multi_sums) << length
        single_sums |= 1 << length
    dominating = multi_sums
    for extra in range(1, slack + 1):
        dominating |= (1 | single_sums | multi_sums) << extra
    return any(
        dominating >> length & 1 for length, n in available.items() if n > used[length]
    )
