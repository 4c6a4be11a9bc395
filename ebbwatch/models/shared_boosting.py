"""Train multiple gradient-boosted models at once, sharing every pass over the data.

Rows are binned once and stay partitioned. For each tree level, one Spark aggregation sums the
gradients by model, node, feature and bin, with each model's held-out fold masked out. Splits are
chosen from these histograms by second-order gain (Chen and Guestrin, 2016). A search over any
number of hyperparameter settings and folds thus takes no more passes than its deepest single fit.

The binned blocks are stored in an RDD because they are scanned hundreds of times, and a DataFrame
would need query planning for each scan. The margins (running log-odds) are stored in a separate,
co-partitioned RDD, so adding a tree rewrites only the margins.
"""

import itertools
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

from ebbwatch.models.binned_trees import (
    GRADIENT_SCALE,
    BinnedFeature,
    NodeArrays,
    add_wide,
    feature_bin_offsets,
    gradient_histograms,
    held_out_leavers,
    compute_updated_margins,
    to_bin_indices,
)
from ebbwatch.session import UNLIMITED_ARROW_BATCH_SETTINGS, overriding
from ebbwatch.sources.workspace import checkpoint

NO_FOLD = -1
# Cost of launching a task and merging its histograms, in units of work (rows times models).
TASK_OVERHEAD = 200_000
MAX_TASK_WORK = 20_000_000
# A row's bin indices are shared by all models and take about as many bytes as this many margins.
NUM_SHARED_WORDS = 4
MAX_FAN_IN = 16
# If any category value is longer than this, the session's Arrow batch byte limit stays in effect.
SHORT_TEXT_LENGTH = 256
# Binned rows are shuffled in small batches, which each task concatenates into blocks.
ROWS_PER_SHUFFLE_BATCH = 1_000
MAX_BLOCK_ROWS = 128_000
# Keeps a block's margins small enough for the worker to reuse their memory.
MAX_BLOCK_WORK = 7_000_000
# The JVM already sees blocks as bytes. A serialised level would recompress them after every tree.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Sample size for estimating which child of a split is smaller. Affects speed only, not results.
SAMPLE_ROWS = 2_048
# Truncates the lineage, so at most this many trees are reapplied after an executor is lost.
TREES_PER_CHECKPOINT = 10
MIN_GAIN = 1e-6
GAINS_PER_CHUNK = 50_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a boosted ensemble.

    ``min_leaf_weight`` is the minimum hessian sum of a leaf, and ``l2_penalty`` shrinks its value.
    Each numeric feature is discretised into at most ``max_bins`` bins, at quantiles of all training
    rows. Training is deterministic, so ``seed`` is only recorded with the model.
    """

    learning_rate: float = 0.27
    max_depth: int = 6
    trees: int = 83
    min_leaf_weight: float = 1.0
    l2_penalty: float = 1.0
    max_bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        positive_params = (
            self.learning_rate,
            self.max_depth,
            self.min_leaf_weight,
            self.l2_penalty,
        )
        if min(positive_params) <= 0 or self.trees < 0 or self.max_bins < 2:
            raise ValueError(f"no trees can be grown with {self}")


class ModelSpec(NamedTuple):
    """Hyperparameters and held-out fold for one of the jointly trained models."""

    settings: TreeSettings
    held_out: int = NO_FOLD


class _BestSplits(NamedTuple):
    """Each node's best split: its bin range, gain, and the hessian and gradient sums per side."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


class SharedBoosting:
    """Train the models in ``specs``, adding one tree to each per round. Use as a context manager.

    ``train_df`` has ``count`` rows, each with a struct of the ``features``, a label and a fold. A
    model's trees depend only on its training rows, not on row order, partitioning or other models.
    """

    def __init__(
        self,
        train_df: DataFrame,
        count: int,
        features: Sequence[BinnedFeature],
        specs: Sequence[ModelSpec],
    ) -> None:
        self.trees: list[list[NodeArrays]] = [[] for _ in specs]
        self._features = features
        self._firsts = feature_bin_offsets(features)
        self._ranges = _candidate_split_ranges(features)
        self._held_out = np.array([spec.held_out for spec in specs])
        self._rate, self._depth, self._min_weight, self._penalty = (
            np.array([getattr(spec.settings, name) for spec in specs])
            for name in ("learning_rate", "max_depth", "min_leaf_weight", "l2_penalty")
        )
        cores = train_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = _choose_task_count(count * len(specs), cores, len(specs))
        self._merge_levels = math.ceil(math.log(num_tasks, MAX_FAN_IN))
        num_models = len(specs)
        self._blocks = _persist_unbatched(
            _to_blocks(train_df, features, num_models, num_tasks)
        )
        self._margins = _persist_unbatched(
            self._blocks.map(lambda block: np.zeros((num_models, len(block[0])), "f4"))
        )
        self._superseded: list[RDD] = []
        self._scouts = _sample_binned_columns(self._blocks, count // SAMPLE_ROWS + 1)

    def __enter__(self) -> "SharedBoosting":
        return self

    def __exit__(self, *_: object) -> None:
        for rdd in (*self._superseded, self._margins, self._blocks):
            rdd.unpersist()

    def grow_to(self, trees: int) -> None:
        """Run boosting rounds until every model has the given number of trees."""
        while len(self.trees[0]) < trees:
            nodes, model_ids = self._grow_one_tree_each()
            for model_id, ensemble in enumerate(self.trees):
                ensemble.append(_extract_subtree(nodes, model_ids == model_id))
            self._advance(nodes)

    def held_out_recalls(self) -> list[float]:
        """Return each model's current recall on its held-out fold, or 0 if that has no churners."""
        counts = self._with_margins().map(partial(held_out_leavers, self._held_out))
        true_positives, positives = self._total(counts)
        return (true_positives / np.maximum(positives, 1)).tolist()

    def _grow_one_tree_each(self) -> tuple[NodeArrays, np.ndarray]:
        """Grow one tree per model, level by level. Return the nodes and each node's model index.

        Uses histogram subtraction: only the smaller child of a split is aggregated, and its
        sibling's histogram is the parent's minus that one.
        """
        model_ids = frontier = np.arange(len(self.trees))
        histograms = self._histograms(
            _make_leaves(0, np.zeros(len(model_ids))), frontier, level=0
        )
        nodes = _make_leaves(
            0, self._weights(histograms[:, : self._firsts[1]].sum(axis=1), model_ids)
        )
        for level in range(1, self._depth.max() + 1):
            best = self._best_splits(histograms, model_ids[frontier])
            split_indices = np.flatnonzero(best.gain > MIN_GAIN)
            parents = frontier[split_indices]
            child_sums = best.sides[split_indices]
            left_ids = len(model_ids) + 2 * np.arange(len(parents))
            for name in ("feature", "low", "high", "gain"):
                getattr(nodes, name)[parents] = getattr(best, name)[split_indices]
            nodes.child[parents] = left_ids
            child_model_ids = model_ids[parents].repeat(2)
            children = _make_leaves(
                len(model_ids),
                self._weights(child_sums.reshape(-1, 2), child_model_ids),
            )
            nodes = NodeArrays(*map(np.concatenate, zip(nodes, children, strict=True)))
            model_ids = np.append(model_ids, child_model_ids)

            can_grow = self._depth[model_ids[parents]] > level
            if not can_grow.any():
                break
            left_ids = left_ids[can_grow]
            sizes = nodes.paths_to(np.append(left_ids, left_ids + 1), level).row_counts(
                self._scouts
            )
            right_is_smaller = sizes[len(left_ids) :] < sizes[: len(left_ids)]
            smaller_hists = self._histograms(nodes, left_ids + right_is_smaller, level)
            histograms = np.concatenate(
                [smaller_hists, histograms[split_indices[can_grow]] - smaller_hists]
            )
            frontier = np.concatenate(
                [left_ids + right_is_smaller, left_ids + ~right_is_smaller]
            )
        return nodes, model_ids

    def _histograms(
        self, nodes: NodeArrays, node_ids: np.ndarray, level: int
    ) -> np.ndarray:
        paths = nodes.paths_to(node_ids, level)
        build_histograms = partial(
            gradient_histograms, paths, self._held_out, self._firsts[-1]
        )
        return self._total(self._with_margins().mapPartitions(build_histograms))

    def _with_margins(self) -> RDD:
        return self._blocks.zip(self._margins).map(lambda pair: (*pair[0], pair[1]))

    def _total(self, counts: RDD) -> np.ndarray:
        """Sum count arrays, using ``treeReduce`` if there are many partitions.

        This materialises the current margins, so the superseded ones can be unpersisted.
        """
        if self._merge_levels > 1:
            total = counts.treeReduce(add_wide, self._merge_levels)
        else:
            total = counts.reduce(add_wide)
        while self._superseded:
            self._superseded.pop().unpersist()
        return total

    def _advance(self, nodes: NodeArrays) -> None:
        nodes_bc = self._blocks.context.broadcast(tuple(nodes))
        depths = self._depth.tolist()
        blocks = self._with_margins()
        new_margins = blocks.map(
            lambda block: compute_updated_margins(
                NodeArrays(*nodes_bc.value), depths, block
            )
        )
        self._superseded.append(self._margins)
        self._margins = _persist_unbatched(new_margins)
        if len(self.trees[0]) % TREES_PER_CHECKPOINT == 0:
            self._margins.checkpoint()

    def _weights(self, totals: np.ndarray, model_ids: np.ndarray) -> np.ndarray:
        """Compute each node's weight as a damped Newton step from its hessian and gradient sums."""
        hessian, gradient = totals.T / GRADIENT_SCALE
        return -self._rate[model_ids] * gradient / (hessian + self._penalty[model_ids])

    def _best_splits(
        self, histograms: np.ndarray, model_ids: np.ndarray
    ) -> _BestSplits:
        """Find the highest-gain split of each node, taking the first candidate on ties.

        If a node has no missing values in training, they default to the side with the larger
        hessian sum.
        """
        chunk_size = max(1, GAINS_PER_CHUNK // self._ranges.shape[1])
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(histograms), chunk_size)
        )
        chunk_splits = (
            self._search_ranges(histograms[chunk], model_ids[chunk]) for chunk in chunks
        )
        best = _BestSplits(*map(np.concatenate, zip(*chunk_splits, strict=True)))
        missing_bin = self._firsts[best.feature]
        is_numeric = ~np.array([feature.is_category for feature in self._features])[
            best.feature
        ]
        needs_default = is_numeric & (
            histograms[np.arange(len(histograms)), missing_bin, 0] == 0
        )
        default_low = missing_bin + (best.sides[:, 0, 0] < best.sides[:, 1, 0])
        return best._replace(low=np.where(needs_default, default_low, best.low))

    def _search_ranges(
        self, histograms: np.ndarray, model_ids: np.ndarray
    ) -> _BestSplits:
        _, lows, highs = self._ranges
        bin_sums = np.ascontiguousarray(histograms.T, np.float64)
        prefix_sums = np.cumulative_sum(bin_sums, axis=1, include_initial=True)
        parent = prefix_sums[:, self._firsts[1], None]
        left = prefix_sums.take(highs + 1, axis=1) - prefix_sums.take(lows, axis=1)
        right = parent - left
        penalty = self._penalty[model_ids] * GRADIENT_SCALE

        def structure_score(totals: np.ndarray) -> np.ndarray:
            return totals[1] ** 2 / (totals[0] + penalty)

        scores = structure_score(left) + structure_score(right)
        scores *= (
            np.minimum(left[0], right[0])
            >= self._min_weight[model_ids] * GRADIENT_SCALE
        )
        best = scores.argmax(axis=0)
        node = np.arange(len(histograms))
        gains = (scores[best, node] - structure_score(parent)[0]) / GRADIENT_SCALE
        child_sums = np.stack([left[:, best, node].T, right[:, best, node].T], axis=1)
        return _BestSplits(*self._ranges[:, best], gains, child_sums)


def _choose_task_count(work: int, cores: int, num_models: int = 1) -> int:
    """Choose a task count that balances overhead against task duration and bounds task size."""
    optimal_tasks = min(cores, math.isqrt(work // TASK_OVERHEAD))
    data_size = (
        work / num_models * (NUM_SHARED_WORDS + num_models) / (NUM_SHARED_WORDS + 1)
    )
    num_tasks = max(2, optimal_tasks, math.ceil(data_size / MAX_TASK_WORK))
    # Round up to full waves, since a partial last wave would leave cores idle in every pass.
    return num_tasks if num_tasks <= cores else cores * math.ceil(num_tasks / cores)


def _to_blocks(
    train_df: DataFrame,
    features: Sequence[BinnedFeature],
    num_models: int,
    num_tasks: int,
) -> RDD:
    """Bin the rows once into checkpointed blocks of bin indices, labels and folds.

    Binning happens before repartitioning, so only one bin index per value is shuffled.
    """
    # With many models, divide a full block into equal parts that a pass can concatenate again.
    num_parts = math.ceil(MAX_BLOCK_ROWS * num_models / MAX_BLOCK_WORK)
    chunks_per_block = max(1, MAX_BLOCK_ROWS // num_parts // ROWS_PER_SHUFFLE_BATCH)

    def bin_and_serialise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *inputs, labels, folds = batch.columns
            labels_and_folds = labels.to_numpy().astype(
                np.int8
            ), folds.to_numpy().astype(np.int16)
            arrays = to_bin_indices(features, inputs).T, *labels_and_folds
            boundaries = range(
                ROWS_PER_SHUFFLE_BATCH, len(batch), ROWS_PER_SHUFFLE_BATCH
            )
            chunks = zip(
                *(np.split(array, boundaries, axis=-1) for array in arrays), strict=True
            )
            yield pa.record_batch({"parcel": [pickle.dumps(chunk) for chunk in chunks]})

    def assemble_blocks(
        rows: Iterator[tuple[bytes]],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for row_group in itertools.batched(rows, chunks_per_block):
            arrays = zip(
                *(pickle.loads(payload) for (payload,) in row_group), strict=True
            )
            columns, labels, folds = (
                np.concatenate(parts, axis=-1) for parts in arrays
            )
            yield columns.T, labels, folds

    # Spark transfers top-level columns to Python much faster than struct fields.
    flat_df = train_df.select("inputs.*", "label", "fold").toDF(
        *map(str, range(len(features) + 2))
    )
    categories = (
        value for feature in features if feature.is_category for value in feature.cuts
    )
    all_short = all(len(value) <= SHORT_TEXT_LENGTH for value in categories)
    with overriding(
        train_df.sparkSession, UNLIMITED_ARROW_BATCH_SETTINGS if all_short else {}
    ):
        chunks_df = checkpoint(
            flat_df.mapInArrow(bin_and_serialise, "parcel binary").repartition(
                num_tasks
            )
        )
    return chunks_df.rdd.mapPartitions(assemble_blocks)


def _persist_unbatched(rdd: RDD) -> RDD:
    """Persist with a serialiser batch size of 1, or ``zip`` would reserialise in every pass."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        BLOCK_STORAGE_LEVEL
    )


def _sample_binned_columns(blocks: RDD, stride: int) -> np.ndarray:
    """Collect the bin indices of every ``stride``-th row per block, as a features-by-rows array."""
    return np.hstack(blocks.map(lambda block: block[0][::stride].T.copy()).collect())


def _candidate_split_ranges(features: Sequence[BinnedFeature]) -> np.ndarray:
    """Return the feature index, first bin and last bin of each range a split may send left."""
    bin_offsets = feature_bin_offsets(features).tolist()
    candidates = []
    for feature_idx, feature in enumerate(features):
        missing_bin, end = bin_offsets[feature_idx : feature_idx + 2]
        if feature.is_category:
            candidates += [
                (feature_idx, bin_idx, bin_idx) for bin_idx in range(missing_bin, end)
            ]
        else:
            lows = missing_bin, missing_bin + 1
            candidates += [
                (feature_idx, low, high) for low in lows for high in range(low, end - 1)
            ]
    return np.array(candidates).T


def _make_leaves(first_id: int, weights: np.ndarray) -> NodeArrays:
    count = len(weights)
    max_bin = np.iinfo(np.int32).max
    bounds = np.zeros(count, np.int32), np.full(count, max_bin, np.int32)
    node_ids = np.arange(first_id, first_id + count)
    return NodeArrays(
        np.zeros(count, np.int64), *bounds, node_ids, weights, np.zeros(count)
    )


def _extract_subtree(nodes: NodeArrays, mask: np.ndarray) -> NodeArrays:
    subtree = NodeArrays(*(values[mask] for values in nodes))
    return subtree._replace(child=np.searchsorted(np.flatnonzero(mask), subtree.child))
