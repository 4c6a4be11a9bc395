"""Tests for the per-block boosting kernel against a row-by-row reference traversal."""

import numpy as np
import pytest

from ebbwatch.models.binned_trees import (
    GRADIENT_SCALE,
    MAX_PACKED_ROWS,
    MIN_SPARSE_MODELS,
    NodeArrays,
    gradient_histograms,
    coalesce_blocks,
    make_split_evaluator,
    to_bundles,
    build_sparse_bundles,
    make_bundle_width_selector,
)

MODELS, DEPTH, FEATURES, BINS = 3, 6, 4, 5


def make_complete_trees(rng):
    """Build one complete tree per model, in level order, with random split ranges."""
    node_ids = np.arange(MODELS * (2 ** (DEPTH + 1) - 1))
    is_internal = node_ids < MODELS * (2**DEPTH - 1)
    feature = rng.integers(FEATURES, size=len(node_ids))
    low, high = feature * BINS + np.sort(
        rng.integers(BINS, size=(2, len(node_ids))), axis=0
    )
    return NodeArrays(
        feature,
        low,
        high,
        np.where(is_internal, MODELS + 2 * node_ids, node_ids),
        None,
        None,
    )


@pytest.mark.parametrize("rows", [1, 8, 301])
@pytest.mark.parametrize("level", [0, 1, DEPTH])
def test_gradient_histograms_match_row_by_row_traversal(level, rows):
    rng = np.random.default_rng(rows)
    nodes = make_complete_trees(rng)
    held_out = np.array([-1, 0, 1])
    cells = (
        rng.integers(BINS, size=(rows, FEATURES)) + BINS * np.arange(FEATURES)
    ).astype("u1")
    labels = rng.integers(2, size=rows)
    folds = rng.integers(3, size=rows)
    margins = rng.normal(size=(MODELS, rows))
    level_nodes = np.arange(MODELS * (2**level - 1), MODELS * (2 ** (level + 1) - 1))
    target_nodes = rng.permutation(level_nodes)[1:]

    expected = np.zeros((len(nodes.child), FEATURES * BINS, 2))
    for model, row in np.argwhere(folds != held_out[:, None]):
        node = model
        prob = 1 / (1 + np.exp(-margins[model, row]))
        for _ in range(level):
            goes_left = (
                nodes.low[node] <= cells[row, nodes.feature[node]] <= nodes.high[node]
            )
            node = nodes.child[node] + (not goes_left)
        expected[node, cells[row]] += prob * (1 - prob), prob - labels[row]

    paths = nodes.paths_to(target_nodes, level)
    block = (cells, labels, folds, margins)
    (actual,) = gradient_histograms(paths, held_out, FEATURES * BINS, [block])
    np.testing.assert_allclose(
        actual, GRADIENT_SCALE * expected[target_nodes], atol=rows
    )


def random_cells(rng, rows):
    return (
        rng.integers(BINS, size=(rows, FEATURES)) + BINS * np.arange(FEATURES)
    ).astype("u1")


def traverse_tree(nodes, cells, root, levels):
    node_ids = np.full(len(cells), root)
    for _ in range(levels):
        cell = cells[np.arange(len(cells)), nodes.feature[node_ids]]
        goes_right = (cell < nodes.low[node_ids]) | (cell > nodes.high[node_ids])
        node_ids = nodes.child[node_ids] + goes_right
    return node_ids


@pytest.mark.parametrize("rows", [20_001, 70_001])
@pytest.mark.parametrize("level", [0, 2, DEPTH])
def test_bundled_features_produce_exact_histograms(level, rows):
    rng = np.random.default_rng(level)
    nodes = make_complete_trees(rng)
    cells = random_cells(rng, rows)
    held_out = np.array([-1, 0, 1])
    labels = rng.integers(2, size=rows, dtype="i1")
    folds = rng.integers(10, size=rows)
    margins = rng.normal(size=(MODELS, rows)).astype("f4")
    assert [len(bundle.spans) for bundle in to_bundles(cells.T, BINS**3)] == [3, 1]

    expected = np.zeros((len(nodes.child), FEATURES * BINS, 2), np.int64)
    for model, prob in enumerate(0.5 + 0.5 * np.tanh(0.5 * margins)):
        hessian = np.floor(prob * (1 - prob) * GRADIENT_SCALE) + 1
        gradients = np.column_stack(
            [hessian, np.rint((prob - labels) * GRADIENT_SCALE)]
        )
        gradients[folds == held_out[model]] = 0
        node_ids = traverse_tree(nodes, cells, model, level)
        np.add.at(
            expected, (node_ids[:, None], cells), gradients.astype(np.int64)[:, None]
        )

    target_nodes = np.arange(MODELS * (2**level - 1), MODELS * (2 ** (level + 1) - 1))
    paths = nodes.paths_to(target_nodes, level)
    block = (cells, labels, folds, margins)
    (actual,) = gradient_histograms(paths, held_out, FEATURES * BINS, [block])
    np.testing.assert_array_equal(actual, expected[target_nodes])


def test_descend_routes_rows_correctly_and_caches_splits_across_trees():
    rng = np.random.default_rng(0)
    nodes = make_complete_trees(rng)
    cells = random_cells(rng, 301)
    evaluate_split = make_split_evaluator(cells)
    for model in range(MODELS):
        for levels in (0, 1, DEPTH):
            end_nodes, indices = nodes.descend(
                evaluate_split, len(cells), model, levels
            )
            np.testing.assert_array_equal(
                np.take(end_nodes, indices), traverse_tree(nodes, cells, model, levels)
            )
    assert evaluate_split.cache_info().misses <= FEATURES * BINS * (BINS + 1) // 2


def test_supports_trees_with_more_than_256_leaves():
    depth, node_ids = 9, np.arange(2**10 - 1)
    feature = np.log2(node_ids + 1).astype(int) % depth
    child = np.where(node_ids < 2**depth - 1, 2 * node_ids + 1, node_ids)
    nodes = NodeArrays(feature, 2 * feature, 2 * feature, child, node_ids, None)
    leaves = node_ids[2**depth - 1 :]
    zeros = np.zeros(2**depth, int)
    bits = np.arange(2**depth)[:, None] >> np.arange(depth)[::-1] & 1
    cells = (bits + 2 * np.arange(depth)).astype("u1")
    np.testing.assert_array_equal(
        nodes.log_odds(make_split_evaluator(cells), len(cells), 0, depth), leaves
    )

    paths = nodes.paths_to(leaves, depth)
    block = (cells, zeros, zeros, np.zeros((1, 2**depth)))
    (actual,) = gradient_histograms(paths, np.array([-1]), 2 * depth, [block])
    np.testing.assert_array_equal(actual[:, 1::2, 1], bits * GRADIENT_SCALE // 2)


def test_single_model_bundles_only_rows_in_target_nodes(monkeypatch):
    bundled_row_counts = []

    def spy_to_bundles(columns, max_width):
        bundled_row_counts.append(columns.shape[1])
        return to_bundles(columns, max_width)

    monkeypatch.setattr("ebbwatch.models.binned_trees.to_bundles", spy_to_bundles)
    cells = random_cells(np.random.default_rng(0), 1_000)
    zeros = np.zeros(1_000, int)
    stump = NodeArrays(zeros[:3], zeros[:3], zeros[:3], np.array([1, 1, 2]), None, None)
    paths = stump.paths_to(np.array([1]), 1)
    block = (cells, zeros, zeros, np.zeros((1, 1_000)))
    (actual,) = gradient_histograms(paths, np.array([-1]), FEATURES * BINS, [block])
    left_rows = cells[cells[:, 0] == 0]
    assert bundled_row_counts == [len(left_rows)]
    counts = np.bincount(left_rows.ravel(), minlength=FEATURES * BINS)
    np.testing.assert_array_equal(actual[0, :, 1], counts * GRADIENT_SCALE // 2)


@pytest.mark.parametrize("rows", [MAX_PACKED_ROWS, 2 * MAX_PACKED_ROWS + 1])
@pytest.mark.parametrize("leaving", [0, 0.3, 1])
@pytest.mark.parametrize("error", [0, 99])
def test_packed_sums_are_exact_at_max_gradient_and_hessian(rows, leaving, error):
    labels = (np.arange(rows) < leaving * rows).astype("i1")
    zero = np.zeros(1, int)
    margins = (error * (1 - 2 * labels)).astype("f4")[None]
    paths = NodeArrays(zero, zero, zero, zero, None, None).paths_to(zero, level=0)
    block = labels.astype("u1")[:, None], labels, np.zeros_like(labels), margins
    ((actual,),) = gradient_histograms(paths, np.array([-1]), 2, [block])
    hessian, gradient = (
        (1, GRADIENT_SCALE) if error else (2**14 + 1, GRADIENT_SCALE // 2)
    )
    counts = np.bincount(labels, minlength=2)[:, None]
    np.testing.assert_array_equal(
        actual, counts * [[hessian, gradient], [hessian, -gradient]]
    )


def test_bundle_width_grows_only_when_it_saves_additions():
    select_width = make_bundle_width_selector(
        np.tile(np.arange(33, dtype="u1"), (6, 1))
    )
    assert select_width(10) < 33 * 33 <= select_width(1_000) == select_width(100_000)


def test_coalescing_small_blocks_preserves_histograms():
    rng = np.random.default_rng(0)
    held_out = np.array([-1, 0, 1])
    blocks = []
    for rows in (64_000, 64_000, 5, 20_000, 120_000):
        labels, folds = rng.integers(2, size=(2, rows))
        margins = rng.normal(size=(MODELS, rows)).astype("f4")
        blocks.append((random_cells(rng, rows), labels, folds, margins))
    assert [len(labels) for _, labels, *_ in coalesce_blocks(blocks)] == [
        128_000,
        20_005,
        120_000,
    ]

    paths = make_complete_trees(rng).paths_to(np.arange(3 * MODELS, 7 * MODELS), 2)
    (combined,) = gradient_histograms(paths, held_out, FEATURES * BINS, blocks)
    per_block = (
        next(gradient_histograms(paths, held_out, FEATURES * BINS, [block]))
        for block in blocks
    )
    np.testing.assert_array_equal(combined, sum(per_block))


@pytest.mark.parametrize(("noise", "bundle_count"), [(2, 1), (30, 3)])
def test_correlated_features_share_a_sparse_bundle_at_roots_of_many_models(
    noise, bundle_count
):
    rng = np.random.default_rng(0)
    rows = 50_000
    roots = np.arange(MIN_SPARSE_MODELS)
    bins = (
        3 * rng.integers(10, size=(rows, 1)) + rng.integers(noise, size=(rows, 6))
    ) % 30
    cells = (bins + 30 * np.arange(6)).astype("u1")
    assert len(build_sparse_bundles(cells.T)) == bundle_count

    labels = rng.integers(2, size=rows)
    folds = rng.integers(10, size=rows)
    block = cells, labels, folds, rng.normal(size=(len(roots), rows)).astype("f4")
    nodes = NodeArrays(roots, roots, roots, roots, None, None)
    held_out = roots % 11 - 1

    def get_histograms(target_nodes):
        return next(
            gradient_histograms(nodes.paths_to(target_nodes, 0), held_out, 180, [block])
        )

    np.testing.assert_array_equal(
        get_histograms(roots),
        np.vstack([get_histograms(root) for root in roots[:, None]]),
    )
