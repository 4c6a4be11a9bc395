"""Plan how to pack chunks into sequences, using only the histogram of chunk sizes.

Following Krell et al. (2021), a packing strategy is a combination of a few sizes that fills a
sequence exactly, and non-negative least squares (NNLS) finds how often to repeat each strategy.
The cost depends on the number of sizes, not on the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from ebbwatch.llm.arrays import list_sums, run_offsets

# Maximum number of sizes, or size classes, in one least-squares problem.
MAX_SIZES = 512

PackingStrategy = tuple[int, ...]


def plan_packing(histogram: np.ndarray, depth: int) -> Counter[PackingStrategy]:
    """Return a repeat count per strategy such that every chunk is packed exactly once.

    ``histogram[size]`` counts the chunks of each size from 1 up to the sequence length. NNLS is
    solved for the most frequent exact sizes and, for long sequences, also for all sizes bucketed
    into classes. Leftover chunks are packed greedily by actual size, into the remaining space of
    planned sequences and into new ones. The plan with fewer sequences is returned.
    """
    plans = [_plan_by_frequent_sizes(histogram, depth)]
    if len(histogram) - 1 > MAX_SIZES:
        plans.append(_plan_by_size_classes(histogram, depth))
    return min(plans, key=Counter.total)


def enumerate_exact_strategies(
    capacity: int, depth: int, allowed_sizes: Sequence[int] | None = None
) -> Iterator[PackingStrategy]:
    """Yield every way to write ``capacity`` as a sum of at most ``depth`` sizes, largest first.

    ``allowed_sizes`` must be in ascending order. By default, all sizes are allowed.
    """
    allowed_sizes = range(1, capacity + 1) if allowed_sizes is None else allowed_sizes
    if capacity == 0:
        yield ()
    elif depth:
        low = bisect_right(allowed_sizes, (capacity - 1) // depth)
        high = bisect_right(allowed_sizes, capacity)
        for i in reversed(range(low, high)):
            for rest in enumerate_exact_strategies(
                capacity - allowed_sizes[i], depth - 1, allowed_sizes[: i + 1]
            ):
                yield allowed_sizes[i], *rest


def solve_strategy_counts(
    histogram: np.ndarray, depth: int, allowed_sizes: Sequence[int] | None = None
) -> Counter[PackingStrategy]:
    """Solve for the non-negative repeat counts of exact strategies that best fit the histogram.

    Squared errors are weighted by size, since a missing small chunk adds little padding. Uses the
    Lawson-Hanson active-set method, with each strategy's column stored as its list of sizes.
    """
    capacity = len(histogram) - 1
    if not (
        strategies := list(enumerate_exact_strategies(capacity, depth, allowed_sizes))
    ):
        return Counter()
    padded = np.array(
        [strategy + (0,) * (depth - len(strategy)) for strategy in strategies]
    )
    distinct_sizes, size_indices = np.unique(padded, return_inverse=True)
    weights = np.sqrt(distinct_sizes / capacity)
    target = weights * histogram[distinct_sizes]
    tolerance = 1e-9 * max(target.max(), 1)

    active, repeats = np.empty(0, np.int64), np.empty(0)
    columns = np.empty((0, len(distinct_sizes)))
    gram = np.empty((0, 0))
    for _ in range(10 * len(distinct_sizes)):
        neg_gradient = (weights * (target - repeats @ columns))[size_indices.T].sum(
            axis=0
        )
        neg_gradient[active] = 0
        if neg_gradient[best := neg_gradient.argmax()] <= tolerance:
            break
        column = weights * np.bincount(
            size_indices[best], minlength=len(distinct_sizes)
        )
        active, repeats = np.append(active, best), np.append(repeats, 0.0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        while ((solution := np.linalg.solve(gram, columns @ target)) < 0).any():
            infeasible = np.flatnonzero(solution < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - solution[infeasible]
            )
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active, repeats, columns = (
                active[keep_mask],
                repeats[keep_mask],
                columns[keep_mask],
            )
            gram = gram[keep_mask][:, keep_mask]
        repeats = solution
    return Counter(
        {strategies[i]: count for i, count in zip(active, repeats, strict=True)}
    )


def pack_best_fit_decreasing(
    histogram: np.ndarray, initial_plan: Counter[PackingStrategy] | None = None
) -> Counter[PackingStrategy]:
    """Pack chunks with best-fit decreasing, processing identical bins (sequences) in batches.

    Bins in ``initial_plan`` already hold other chunks. Their free space is used, and they are
    included in the result.
    """
    capacity = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[PackingStrategy, int]]] = {}
    free_spaces: list[int] = []

    def add_bins(free_space: int, strategy: PackingStrategy, count: int) -> None:
        if free_space not in bins_by_space:
            insort(free_spaces, free_space)
        bins_by_space.setdefault(free_space, []).append((strategy, count))

    add_bins(capacity, (), int(histogram.sum()))
    for strategy, count in (initial_plan or {}).items():
        add_bins(capacity - sum(strategy), strategy, count)
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space = free_spaces[i := bisect_left(free_spaces, size)]
            strategy, count = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                del bins_by_space[free_space], free_spaces[i]
            chunks_per_bin = min(free_space // size, remaining)
            n_filled = min(count, remaining // chunks_per_bin)
            if n_filled < count:
                add_bins(free_space, strategy, count - n_filled)
            add_bins(
                free_space - chunks_per_bin * size,
                strategy + (size,) * chunks_per_bin,
                n_filled,
            )
            remaining -= chunks_per_bin * n_filled
    bins_by_space.pop(capacity, None)
    plan = Counter()
    for bins in bins_by_space.values():
        for strategy, count in bins:
            plan[strategy] += count
    return plan


def _plan_by_frequent_sizes(
    histogram: np.ndarray, depth: int
) -> Counter[PackingStrategy]:
    """Plan exact fits for the most frequent sizes, then pack the remainder greedily."""
    frequent_sizes = np.sort(
        np.argsort(-histogram[1:], stable=True)[:MAX_SIZES] + 1
    ).tolist()
    remaining, plan = histogram.copy(), Counter()
    for strategy, repeats in solve_strategy_counts(
        histogram, depth, frequent_sizes
    ).most_common():
        if count := _consume_chunks(remaining, strategy, int(repeats + 1e-6)):
            plan[strategy] = count
    return pack_best_fit_decreasing(remaining, plan)


def _plan_by_size_classes(
    histogram: np.ndarray, depth: int
) -> Counter[PackingStrategy]:
    """Plan exact fits for rounded-up size classes, then pack the remainder greedily.

    Each class in a strategy is filled with its largest remaining chunk.
    """
    capacity = len(histogram) - 1
    class_bounds = run_offsets(-(-np.arange(capacity + 1) * MAX_SIZES // capacity))
    class_counts = list_sums(histogram, class_bounds)
    remaining = histogram.copy()
    plan = Counter()
    for class_strategy, repeats in solve_strategy_counts(
        class_counts, depth
    ).most_common():
        pending_repeats = _consume_chunks(
            class_counts, class_strategy, int(repeats + 1e-6)
        )
        while pending_repeats:
            strategy = _largest_available_sizes(class_strategy, remaining, class_bounds)
            count = _consume_chunks(remaining, strategy, pending_repeats)
            plan[strategy] += count
            pending_repeats -= count
    return pack_best_fit_decreasing(remaining, plan)


def _consume_chunks(
    remaining: np.ndarray, strategy: PackingStrategy, max_repeats: int
) -> int:
    """Subtract up to ``max_repeats`` repeats from ``remaining`` in place, and return how many."""
    count = int(
        min(
            max_repeats,
            *(
                remaining[size] // multiplicity
                for size, multiplicity in Counter(strategy).items()
            ),
        )
    )
    np.subtract.at(remaining, list(strategy), count)
    return count


def _largest_available_sizes(
    class_strategy: PackingStrategy, remaining: np.ndarray, class_bounds: np.ndarray
) -> PackingStrategy:
    """For each size class in turn, select the largest size still available in ``remaining``."""
    selected: list[int] = []
    for size_class in class_strategy:
        sizes = reversed(range(class_bounds[size_class], class_bounds[size_class + 1]))
        selected.append(
            next(size for size in sizes if remaining[size] > selected.count(size))
        )
    return tuple(selected)
