"""Vectorised NumPy kernels that score Arrow batches with stored trees.

The equivalent SQL has thousands of nested CASE branches, which exceed the JVM's method size limit
and disable code generation. This module is pickled by value, so executors need NumPy and Arrow but
not this package.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


class Split(NamedTuple):
    """A split on one input. Each branch is either another split or a leaf index.

    Leaf indices use the narrowest unsigned type, since traversal is bound by memory bandwidth.
    """

    input: int
    threshold: float
    missing_left: bool
    left: "Split | np.unsignedinteger"
    right: "Split | np.unsignedinteger"


class Tree(NamedTuple):
    """A tree with each leaf's log-odds and per-input contributions (NaN if not on its path)."""

    root: Split | np.unsignedinteger
    weights: np.ndarray
    credits: np.ndarray


def _to_input_vectors(batch: pa.StructArray) -> list[np.ndarray]:
    """Convert the batch to one NumPy array per input, with NaN for null."""
    return [values.to_numpy(zero_copy_only=False) for values in batch.flatten()]


def _find_terminal_nodes(
    node: Split | np.unsignedinteger, inputs: list[np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index. Missing values are NaN, for which comparisons are false."""
    if not isinstance(node, Split):
        return node
    values = inputs[node.input]
    goes_right = (
        values >= node.threshold if node.missing_left else ~(values < node.threshold)
    )
    left = _find_terminal_nodes(node.left, inputs)
    right = _find_terminal_nodes(node.right, inputs)
    return left + goes_right.view(np.uint8) * (right - left)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def margins(trees: Sequence[Tree], batch: pa.StructArray) -> pa.Array:
    """Return each row's log-odds, summed over all trees."""
    inputs = _to_input_vectors(batch)
    total = np.zeros(len(batch))
    for tree in trees:
        total += tree.weights.take(_find_terminal_nodes(tree.root, inputs))
    return pa.array(total)


def running_margins(trees: Sequence[Tree], batch: pa.StructArray) -> pa.Array:
    """Return each row's cumulative log-odds after each tree."""
    inputs = _to_input_vectors(batch)
    leaf_weights = np.zeros((len(trees), len(batch)))
    for index, tree in enumerate(trees):
        leaf_weights[index] = tree.weights.take(_find_terminal_nodes(tree.root, inputs))
    return _matrix_to_list_array(leaf_weights.cumsum(axis=0).T)


def contributions(trees: Sequence[Tree], batch: pa.StructArray) -> pa.Array:
    """Return each row's total contribution per input, or null if no decision path uses it."""
    inputs = _to_input_vectors(batch)
    total = np.zeros((len(batch), len(inputs)))
    is_used = np.zeros(total.shape, dtype=bool)
    for tree in trees:
        leaf_indices = _find_terminal_nodes(tree.root, inputs)
        total += np.nan_to_num(tree.credits).take(leaf_indices, axis=0)
        is_used |= (~np.isnan(tree.credits)).take(leaf_indices, axis=0)
    return _matrix_to_list_array(np.where(is_used, total, np.nan))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
