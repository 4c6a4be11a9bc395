"""Per-block gradient boosting routines: feature binning, tree traversal and gradient histograms.

Each feature has a contiguous range of histogram bins (also called cells): the first for missing
values, then one per numeric interval or category. A split sends one range of bins to the left,
which covers both one-hot splits and threshold splits with either direction for missing values.
This module is pickled by value when sent to executors.
"""

import gc
import itertools
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Gradients are quantised to multiples of 1 / GRADIENT_SCALE, so sums are exact in any order.
GRADIENT_SCALE = 2**16
# One int64 packs a gradient (high bits) and Hessian (low bits), exact up to MAX_PACKED_ROWS rows.
HESSIAN_BITS = 31
MAX_PACKED_ROWS = 131_000
ROWS_PER_CHUNK = 2**15
# Paths are evaluated in groups. For small blocks, one group can span several models.
MAX_GROUP_PATHS = 127
MAX_GROUP_ROWS = 2**16
BUNDLE_WIDTHS = (2**5, 2**7, 2**9, 2**11, 2**13)
# Adding a row to one extra bundle costs as much as marginalising this many joint bins.
JOINT_CELLS_PER_ADDITION = 3
# Sparse bundles are worth building when at least this many models start from the same rows.
MIN_SPARSE_MODELS = 32
MAX_COLLECTED_OBJECTS = 20_000
REUSED_HEAP_BYTES = 30 * 2**20

# Bin indices (column-major), labels, folds, and each row's log-odds under each model.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Maps a feature and an inclusive bin range to a bitset of the rows within that range.
Tester = Callable[[int, int, int], np.ndarray]


class BinnedFeature(NamedTuple):
    """A model input. ``cuts`` holds its bin thresholds, or its values if it is categorical."""

    name: str
    cuts: list[float] | list[str]
    is_category: bool

    def bins(self, values: pa.Array) -> np.ndarray:
        """Return each value's 1-based bin, or 0 for null, non-finite and unknown values."""
        if self.is_category:
            codes = pc.index_in(values, pa.array(self.cuts, values.type))
            return codes.fill_null(-1).to_numpy() + 1
        numbers = values.to_numpy(zero_copy_only=False)
        return np.where(
            np.isfinite(numbers), np.searchsorted(self.cuts, numbers, "right") + 1, 0
        )


class NodePaths(NamedTuple):
    """Decision paths from ``roots`` to a set of nodes at the same depth.

    ``tests`` lists the distinct splits on the paths, as a feature and bin range. ``turns`` has one
    row per level and one column per path, holding twice the split index, plus 1 for a right branch.
    """

    roots: np.ndarray
    tests: list[list[int]]
    turns: np.ndarray

    def row_counts(self, columns: np.ndarray) -> np.ndarray:
        """Count the rows of a small batch on each path. Paths must have at least one split."""
        path_bitsets = np.bitwise_and.reduce(self._turning(columns)[self.turns])
        path_bitsets &= np.packbits(np.ones(columns.shape[1], bool))
        return np.bitwise_count(path_bitsets).sum(axis=1)

    def follow(
        self, columns: np.ndarray, root_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of paths, each with the position in the group of every row's path.

        A group has one array of path ids per root, padded with -1. Positions also have one array
        per root; they are 1-based across the whole group, with 0 for rows that match no path.
        ``root_mask`` selects the rows that start at each root. Models share most splits, so each
        is evaluated once into a row bitset, and a path is the intersection of its branches.
        """
        root_bitsets = np.packbits(root_mask, axis=1)
        num_rows = columns.shape[1]
        # The last bitset is an empty sentinel, used for padding.
        bitsets = np.vstack(
            [self._turning(columns), root_bitsets, np.zeros_like(root_bitsets[0])]
        )
        steps = np.vstack([self.turns, 2 * len(self.tests) + self.roots])
        steps = np.pad(steps, [(0, 0), (0, 1)], constant_values=-1)
        path_batches = []
        get_root = self.roots.tolist().__getitem__
        for _, path_ids in itertools.groupby(
            sorted(range(len(self.roots)), key=get_root), get_root
        ):
            path_batches += itertools.batched(path_ids, MAX_GROUP_PATHS)
        batches_per_group = min(
            MAX_GROUP_ROWS // num_rows, MAX_GROUP_PATHS // max(map(len, path_batches))
        )
        for batches in itertools.batched(path_batches, max(1, batches_per_group)):
            padded = np.array(
                [[-1] * len(batches), *itertools.zip_longest(*batches, fillvalue=-1)]
            )
            first_step, *remaining_steps = steps[:, padded]
            path_bitsets = bitsets.take(first_step, axis=0, mode="wrap")
            for step in remaining_steps:
                path_bitsets &= bitsets.take(step, axis=0, mode="wrap")
            group = padded[1:]
            positions = _bitsets_to_indices(path_bitsets, num_rows)
            if len(batches) > 1:
                positions += (positions > 0) * np.arange(
                    0, group.size, len(group), np.uint8
                )[:, None]
            yield group.T, positions

    def _turning(self, columns: np.ndarray) -> np.ndarray:
        """Return a row bitset for the left and right branch of each split."""
        branch_bitsets = np.empty(
            (2 * len(self.tests), math.ceil(columns.shape[1] / 8)), np.uint8
        )
        for left, (feature, low, high) in zip(
            branch_bitsets[::2], self.tests, strict=True
        ):
            left[:] = np.packbits(_in_range(columns[feature], low, high))
        np.invert(branch_bitsets[::2], out=branch_bitsets[1::2])
        return branch_bitsets


class FeatureBundle(NamedTuple):
    """Features that share a joint histogram, so each row needs only one addition for all of them.

    ``spans`` holds each feature's bin range, and ``codes`` holds each row's joint bin.
    """

    spans: list[range]
    codes: np.ndarray

    @property
    def width(self) -> int:
        """The number of joint bins."""
        return math.prod(map(len, self.spans))

    def spread(self, joint_hist: np.ndarray, histograms: np.ndarray) -> None:
        """Marginalise each path's joint histogram into the per-feature bins of ``histograms``."""
        for span in self.spans[:-1]:
            joint_hist = joint_hist.reshape(len(histograms), len(span), -1)
            np.einsum("pcr->pc", joint_hist, out=histograms[:, span.start : span.stop])
            joint_hist = np.einsum("pcr->pr", joint_hist)
        histograms[:, self.spans[-1].start : self.spans[-1].stop] = joint_hist


class SparseFeatureBundle(NamedTuple):
    """A bundle that indexes only observed joint bins, so correlated features fit in one bundle.

    ``members`` lists the joint bins that contain each feature bin, grouped by feature bin.
    ``starts`` gives the offset into ``members`` for each feature bin in ``cells``.
    """

    codes: np.ndarray
    width: int
    cells: np.ndarray
    starts: np.ndarray
    members: np.ndarray

    def spread(self, joint_hist: np.ndarray, histograms: np.ndarray) -> None:
        """Marginalise each path's joint histogram into the per-feature bins of ``histograms``."""
        sums_by_bin = joint_hist.take(self.members, axis=1, mode="wrap")
        histograms[:, self.cells] = np.add.reduceat(sums_by_bin, self.starts, axis=1)


class NodeArrays(NamedTuple):
    """The nodes of one or more trees, stored as parallel arrays.

    Rows whose bin for ``feature`` is between ``low`` and ``high`` inclusive go to ``child``, and
    all others to ``child + 1``. A leaf is its own child. ``weight`` is the log-odds a node adds.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    weight: np.ndarray
    gain: np.ndarray

    def goes_left(self, bin_indices: np.ndarray, node: int) -> np.ndarray:
        """Return a mask of the rows that the split at ``node`` sends to the left child."""
        return _in_range(
            bin_indices[:, self.feature[node]],
            int(self.low[node]),
            int(self.high[node]),
        )

    def descend(
        self, evaluate_split: Tester, num_rows: int, root: int, max_depth: int
    ) -> tuple[list[int], np.ndarray]:
        """Traverse to ``max_depth`` and return the end nodes and each row's index into them."""
        end_bitsets = {}
        stack = [(root, max_depth, np.packbits(np.ones(num_rows, bool)))]
        while stack:
            node, remaining_depth, row_bitset = stack.pop()
            if not remaining_depth or (child := self.child.item(node)) == node:
                end_bitsets[node] = row_bitset
                continue
            split = self.feature.item(node), self.low.item(node), self.high.item(node)
            left = row_bitset & evaluate_split(*split)
            stack += (child, remaining_depth - 1, left), (
                child + 1,
                remaining_depth - 1,
                row_bitset ^ left,
            )
        return list(end_bitsets), _bitsets_to_indices(
            np.array(list(end_bitsets.values())), num_rows
        )

    def log_odds(
        self, evaluate_split: Tester, num_rows: int, root: int, depth: int
    ) -> np.ndarray:
        """Return the log-odds that the tree at ``root`` contributes to each row."""
        leaves, leaf_indices = self.descend(evaluate_split, num_rows, root, depth)
        return self.weight[leaves].take(leaf_indices, mode="wrap")

    def paths_to(self, target_nodes: np.ndarray, level: int) -> NodePaths:
        """Return the decision paths to ``target_nodes``, which must all be at depth ``level``."""
        internal_nodes = np.flatnonzero(self.child != np.arange(len(self.child)))
        parent = np.zeros_like(self.child)
        parent[self.child[internal_nodes]] = parent[self.child[internal_nodes] + 1] = (
            internal_nodes
        )
        ancestors = np.tile(target_nodes, (level + 1, 1))
        for step in range(level):
            ancestors[step + 1] = parent[ancestors[step]]
        splits = ancestors[1:]
        goes_right = ancestors[:-1] - self.child[ancestors[1:]]
        split_keys = self.low[splits].astype(np.int64) << 32 | self.high[splits]
        _, unique_indices, split_ids = np.unique(
            split_keys, return_index=True, return_inverse=True
        )
        unique_splits = np.column_stack([self.feature, self.low, self.high])[
            splits.take(unique_indices)
        ]
        return NodePaths(
            ancestors[-1],
            unique_splits.tolist(),
            2 * split_ids.reshape(splits.shape) + goes_right,
        )


def _in_range(column: np.ndarray, low: int, high: int) -> np.ndarray:
    """Test ``low <= column <= high``. Bins are unsigned, so values below ``low`` wrap around."""
    return column - low <= high - low


def _bitsets_to_indices(bitsets: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the index of the disjoint bitset containing each row, or 0. Mutates ``bitsets``."""
    index_dtype = np.min_scalar_type(len(bitsets))
    bit_planes = []
    while len(bitsets) > 2:
        bitsets, odd_bitsets = bitsets[::2], bitsets[1::2]
        bit_planes.append(np.bitwise_or.reduce(odd_bitsets))
        bitsets[: len(odd_bitsets)] |= odd_bitsets
    high_bits = np.unpackbits(
        np.bitwise_or.reduce(bitsets[1:]), axis=-1, count=num_rows
    )
    indices = high_bits.astype(index_dtype, copy=False)
    for bit_plane in reversed(bit_planes):
        indices += indices
        indices += np.unpackbits(bit_plane, axis=-1, count=num_rows)
    return indices


def make_split_evaluator(bin_indices: np.ndarray) -> Tester:
    """Return a memoised split evaluator, so splits shared between trees are computed once."""
    columns = np.ascontiguousarray(bin_indices.T)
    return cache(
        lambda feature, low, high: np.packbits(_in_range(columns[feature], low, high))
    )


def feature_bin_offsets(features: Sequence[BinnedFeature]) -> np.ndarray:
    """Return the offset of each feature's first bin, followed by the total bin count."""
    return np.cumsum(
        [
            0,
            *(
                len(feature.cuts) + (1 if feature.is_category else 2)
                for feature in features
            ),
        ]
    )


def to_bin_indices(
    features: Sequence[BinnedFeature], columns: Sequence[pa.Array]
) -> np.ndarray:
    """Return the global bin index for each row and feature, in the smallest dtype that fits."""
    *offsets, num_bins = feature_bin_offsets(features)
    feature_columns = zip(features, columns, offsets, strict=True)
    columns = [
        offset + feature.bins(values) for feature, values, offset in feature_columns
    ]
    return np.array(columns, np.min_scalar_type(num_bins)).T


def to_bundles(columns: np.ndarray, max_width: int) -> list[FeatureBundle]:
    """Pack features into bundles. Only single-feature bundles can exceed ``max_width`` bins."""
    bin_ranges = _compute_bin_ranges(columns)

    def build_bundle(first: int, *rest: int) -> FeatureBundle:
        codes = columns[first].astype(np.promote_types(columns.dtype, np.uint16))
        codes -= bin_ranges[first].start
        for feature in rest:
            codes *= len(bin_ranges[feature])
            codes += columns[feature] - bin_ranges[feature].start
        return FeatureBundle([bin_ranges[i] for i in (first, *rest)], codes)

    return [
        build_bundle(*group)
        for group in _group_features_into_bundles(bin_ranges, max_width)
    ]


def build_sparse_bundles(columns: np.ndarray) -> list[SparseFeatureBundle]:
    """Pack features into sparse bundles, merging while marginalising costs at most half a scan."""
    num_rows = columns.shape[1]
    bin_ranges = _compute_bin_ranges(columns)
    groups = []
    for feature in sorted(range(len(bin_ranges)), key=lambda i: -len(bin_ranges[i])):
        num_bins = len(bin_ranges[feature])
        local_bins = columns[feature] - bin_ranges[feature].start
        for group_index, (features, codes, width) in reversed(list(enumerate(groups))):
            if width * num_bins > 4 * num_rows:
                continue
            joint_codes = codes * num_bins + local_bins
            observed = np.zeros(width * num_bins, bool)
            observed[joint_codes] = True
            if (
                2 * (num_observed := np.count_nonzero(observed)) * (len(features) + 1)
                <= num_rows
            ):
                groups[group_index] = (
                    [*features, feature],
                    (np.cumsum(observed) - 1)[joint_codes],
                    num_observed,
                )
                break
        else:
            groups.append(([feature], local_bins.astype(np.intp), num_bins))

    def build_bundle(
        features: list[int], codes: np.ndarray, width: int
    ) -> SparseFeatureBundle:
        representative_rows = np.zeros(width, np.intp)
        representative_rows[codes] = np.arange(num_rows)
        bin_indices = columns[np.ix_(features, representative_rows)].ravel()
        order = np.argsort(bin_indices, kind="stable")
        unique_bins, starts = np.unique(bin_indices[order], return_index=True)
        return SparseFeatureBundle(codes, width, unique_bins, starts, order % width)

    return [build_bundle(*group) for group in groups]


def _compute_bin_ranges(columns: np.ndarray) -> list[range]:
    bounds = zip(
        columns.min(axis=1).tolist(), columns.max(axis=1).tolist(), strict=True
    )
    return [range(low, high + 1) for low, high in bounds]


def _group_features_into_bundles(
    bin_ranges: Sequence[range], max_width: int
) -> dict[tuple[int, ...], int]:
    """Map each bundle's features, ordered by ascending bin count, to its number of joint bins."""
    widths: dict[tuple[int, ...], int] = {}
    for feature, bin_range in sorted(
        enumerate(bin_ranges), key=lambda item: -len(item[1])
    ):
        candidates = (
            group
            for group, width in widths.items()
            if width * len(bin_range) <= max_width
        )
        group = min(candidates, key=widths.get, default=())
        widths[feature, *group] = widths.pop(group, 1) * len(bin_range)
    return widths


def make_bundle_width_selector(columns: np.ndarray) -> Callable[[int], int]:
    """Return a function that picks the cheapest bundle width for a given row count per path."""
    bin_ranges = _compute_bin_ranges(columns)
    layouts = {
        width: _group_features_into_bundles(bin_ranges, width).values()
        for width in BUNDLE_WIDTHS
    }

    def estimate_cost(num_rows: int, width: int) -> float:
        return num_rows * len(layouts[width]) * JOINT_CELLS_PER_ADDITION + sum(
            layouts[width]
        )

    return lambda num_rows: min(layouts, key=partial(estimate_cost, num_rows))


def gradient_histograms(
    paths: NodePaths, held_out: np.ndarray, cell_count: int, blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    """Yield the log-loss Hessian and gradient per bin at each path's end node, summed over blocks.

    Model ``m`` is rooted at node ``m`` and excludes the rows of fold ``held_out[m]``.
    """
    # Python workers run garbage collection after every task. Freezing the loaded modules
    # saves more time than a pass over a small block takes.
    if len(gc.get_objects()) > MAX_COLLECTED_OBJECTS:
        gc.freeze()
    # After one large array is freed, glibc reuses the memory of smaller ones instead of
    # returning it to the OS after each block and page-faulting it back in.
    np.empty(REUSED_HEAP_BYTES, np.uint8)
    totals = np.zeros((len(paths.roots), cell_count, 2), np.int64)
    select_width = None
    for columns, labels, folds, margins in coalesce_blocks(blocks):
        held_out_folds = held_out.astype(folds.dtype)[:, None]
        get_bundles = cache(partial(to_bundles, columns))
        select_width = select_width or make_bundle_width_selector(columns)
        has_many_roots = not len(paths.turns) and len(paths.roots) >= MIN_SPARSE_MODELS
        sparse_bundles = (
            build_sparse_bundles(columns)
            if has_many_roots and len(labels) > ROWS_PER_CHUNK
            else None
        )
        # The extra row absorbs writes for the -1 padding in each group.
        packed = np.zeros((len(totals) + 1, cell_count), np.int64)
        for group, positions in paths.follow(columns, folds != held_out_folds):
            roots, path_ids, positions = (
                paths.roots[group[:, 0]],
                group.ravel(),
                positions.ravel(),
            )
            if not (num_active := int(np.count_nonzero(positions))):
                continue
            group_margins = np.concatenate(
                [part[root] for root in roots for part in margins]
            )
            histograms = packed[path_ids]
            width = select_width(num_active // len(path_ids))
            if len(held_out) == 1 and 3 * num_active < len(labels):
                # Bundle only the active rows: most are inactive, and no other model needs them.
                gather = partial(
                    np.take, indices=np.flatnonzero(positions > 0), axis=-1, mode="wrap"
                )
                bundles = to_bundles(gather(columns), width)
                _accumulate_histograms(
                    histograms,
                    bundles,
                    gather(positions),
                    gather(group_margins),
                    gather(labels),
                )
            else:
                _accumulate_histograms(
                    histograms,
                    sparse_bundles or get_bundles(width),
                    positions,
                    group_margins,
                    labels,
                )
            packed[path_ids] = histograms
        _unpack_and_accumulate(totals, packed[:-1], int(np.count_nonzero(labels)))
    yield totals


def coalesce_blocks(blocks: Iterable[Block]) -> Iterator[tuple]:
    """Merge blocks into batches of up to ``MAX_PACKED_ROWS`` rows to amortise per-path overhead.

    Each batch holds bin indices by column, labels, folds, and a list of per-block log-odds.
    That list is cleared when the next batch is requested, so its memory can be reused.
    """
    buffer: list[Block] = []

    def remaining_capacity() -> int:
        return MAX_PACKED_ROWS - sum(len(part[1]) for part in buffer)

    def flush() -> Iterator[tuple]:
        bin_indices, labels, folds, margins = map(list, zip(*buffer, strict=True))
        buffer.clear()
        columns = np.ascontiguousarray(np.hstack([part.T for part in bin_indices]))
        yield columns, np.concatenate(labels), np.concatenate(folds), margins
        margins.clear()

    for bin_indices, labels, folds, margins in blocks:
        for start in range(0, len(labels), MAX_PACKED_ROWS):
            rows = slice(start, start + MAX_PACKED_ROWS)
            if len(labels[rows]) > remaining_capacity():
                yield from flush()
            buffer.append(
                (bin_indices[rows], labels[rows], folds[rows], margins[:, rows])
            )
            if len(labels[rows]) > remaining_capacity():
                yield from flush()
    if buffer:
        yield from flush()


def _pack_gradients(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each row's gradient and Hessian into one integer, so one addition accumulates both."""
    # Probabilities are scaled by a power of two, which adds no rounding error to their products.
    prob_scale = math.isqrt(GRADIENT_SCALE)
    scaled_prob = np.tanh(0.5 * margins)
    scaled_prob += 1
    scaled_prob *= prob_scale / 2
    hessian = prob_scale - scaled_prob
    hessian *= scaled_prob
    np.floor(hessian, out=hessian)
    hessian += 1
    gradient = labels.astype(scaled_prob.dtype)
    gradient *= -GRADIENT_SCALE
    scaled_prob *= prob_scale
    gradient += scaled_prob
    np.rint(gradient, out=gradient)
    gradient *= 2**HESSIAN_BITS
    packed = gradient.astype(np.int64)
    packed += hessian.astype(np.int64)
    return packed


def _unpack_and_accumulate(
    totals: np.ndarray, packed: np.ndarray, num_positives: int
) -> None:
    """Add ``packed`` to ``totals``, mutating both. ``num_positives`` bounds wrapped gradients."""
    min_gradient = -num_positives * GRADIENT_SCALE
    totals[..., 0] += packed & (2**HESSIAN_BITS - 1)
    packed >>= HESSIAN_BITS
    packed -= min_gradient
    packed &= 2 ** (64 - HESSIAN_BITS) - 1
    packed += min_gradient
    totals[..., 1] += packed


def _accumulate_histograms(
    histograms: np.ndarray,
    bundles: Sequence[FeatureBundle | SparseFeatureBundle],
    positions: np.ndarray,
    margins: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Sum gradients by path and bin. ``positions`` and ``margins`` cover all rows per model."""
    num_rows, is_active = len(labels), positions > 0
    # When most rows are active, adding zeros for the rest is cheaper than filtering them out.
    is_dense = len(histograms) == 1 and 3 * np.count_nonzero(is_active) > 2 * num_rows
    selected = range(num_rows) if is_dense else is_active.nonzero()[0]

    def gather(values: np.ndarray, indices: range | np.ndarray) -> np.ndarray:
        return (
            values[indices.start : indices.stop]
            if is_dense
            else values.take(indices, mode="wrap")
        )

    joint_hists = [
        np.zeros((len(histograms), bundle.width), np.int64) for bundle in bundles
    ]
    index_dtype = np.min_scalar_type(max(joint_hist.size for joint_hist in joint_hists))
    for start in range(0, len(selected), ROWS_PER_CHUNK):
        chunk = selected[start : start + ROWS_PER_CHUNK]
        rows = (
            chunk
            if len(positions) == num_rows
            else chunk - chunk // num_rows * num_rows
        )
        gradients = _pack_gradients(gather(margins, chunk), gather(labels, rows))
        if is_dense:
            gradients[np.flatnonzero(~gather(is_active, chunk))] = 0
        hist_indices = (
            gather(positions, chunk).astype(index_dtype) - 1
            if len(histograms) > 1
            else None
        )
        for bundle, joint_hist in zip(bundles, joint_hists, strict=True):
            codes = gather(bundle.codes, rows)
            flat_indices = (
                codes
                if hist_indices is None
                else hist_indices * joint_hist.shape[1] + codes
            )
            np.add.at(joint_hist.ravel(), flat_indices, gradients)
    for bundle, joint_hist in zip(bundles, joint_hists, strict=True):
        bundle.spread(joint_hist, histograms)


def add_wide(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add two count arrays as int64. May modify ``first`` in place."""
    total = first.astype(np.int64, copy=False)
    total += second
    return total


def compute_updated_margins(
    nodes: NodeArrays, depths: Sequence[int], block: Block
) -> np.ndarray:
    """Return the block's log-odds after adding each model's new tree from ``nodes``."""
    bin_indices, *_, margins = block
    evaluate_split = make_split_evaluator(bin_indices)
    updated = np.empty_like(margins)
    nodes = nodes._replace(weight=nodes.weight.astype(margins.dtype))
    for model, depth in enumerate(depths):
        np.add(
            margins[model],
            nodes.log_odds(evaluate_split, len(bin_indices), model, depth),
            out=updated[model],
        )
    return updated


def held_out_leavers(held_out: np.ndarray, block: Block) -> np.ndarray:
    """Count the true positives and actual positives (churners) in each model's held-out fold."""
    _, labels, folds, margins = block
    is_positive = (labels == 1) & (folds == held_out[:, None])
    return np.array(
        [(is_positive & (margins > 0)).sum(axis=1), is_positive.sum(axis=1)]
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
