"""Tests for how training rows are partitioned into blocks and tasks."""

import numpy as np

from ebbwatch.models import shared_boosting
from ebbwatch.models.binned_trees import (
    GRADIENT_SCALE,
    BinnedFeature,
    NodeArrays,
    gradient_histograms,
)
from ebbwatch.models.shared_boosting import ModelSpec, SharedBoosting, TreeSettings


def test_rows_are_stored_in_few_large_column_major_blocks(spark):
    train_df = spark.range(100_000, numPartitions=3).selectExpr(
        "struct(double(id % 2) AS odd, double(id) AS amount) AS inputs",
        "0 AS label",
        "0 AS fold",
    )
    features = [
        BinnedFeature("odd", [1.0], False),
        BinnedFeature("amount", [30_000.0], False),
    ]
    with SharedBoosting(
        train_df, 100_000, features, [ModelSpec(TreeSettings())]
    ) as boosting:
        blocks = [cells for cells, *_ in boosting._blocks.collect()]
    assert [cells.flags.f_contiguous for cells in blocks] == [True, True]
    assert np.bincount(np.vstack(blocks).ravel()).tolist() == [
        0,
        50_000,
        50_000,
        0,
        30_000,
        70_000,
    ]


def test_max_gradients_in_full_block_do_not_overflow():
    rows = shared_boosting.MAX_BLOCK_ROWS
    zero = np.zeros(1, int)
    paths = NodeArrays(zero, zero, zero, zero, None, None).paths_to(zero, level=0)
    zeros = np.zeros(rows, np.int8)
    block = (
        np.zeros((rows, 1), np.uint8),
        zeros,
        zeros,
        np.full((1, rows), 99, np.float32),
    )
    (histograms,) = gradient_histograms(paths, np.array([-1]), 1, [block])
    assert histograms.tolist() == [[[rows, rows * GRADIENT_SCALE]]]


def test_large_task_count_rounds_up_to_multiple_of_cores():
    assert (
        shared_boosting._choose_task_count(17 * shared_boosting.MAX_TASK_WORK, cores=12)
        == 24
    )


def test_caches_blocks_deserialized_and_builds_histogram_for_smaller_child(spark):
    histogram_nodes = []

    class SpyBoosting(SharedBoosting):
        def _histograms(self, nodes, target_nodes, level):
            histogram_nodes.extend(target_nodes.tolist() if level else [])
            return super()._histograms(nodes, target_nodes, level)

    # The larger left child has no churn, so its Hessian sum soon drops below the right child's.
    train_df = spark.range(5_000).selectExpr(
        "struct(double(id) AS amount) AS inputs",
        "if(id < 4000, 0, id % 2) AS label",
        "0 AS fold",
    )
    features = [BinnedFeature("amount", [4_000.0], False)]
    settings = TreeSettings(1.0, max_depth=2)
    with SpyBoosting(train_df, 5_000, features, [ModelSpec(settings)]) as boosting:
        boosting.grow_to(4)
        assert boosting._blocks.getStorageLevel().deserialized
    assert histogram_nodes == [2, 2, 2, 2]


def test_models_sharing_rows_use_one_task_per_core_until_tasks_grow_large():
    rows, models = 3_000_000, 99
    assert shared_boosting._choose_task_count(rows * models, 12, models) == 12
    assert shared_boosting._choose_task_count(10 * rows * models, 12, models) == 36


def test_growing_trees_updates_margins_without_rebuilding_blocks(spark):
    train_df = spark.range(3_000).selectExpr(
        "struct(double(id) AS amount) AS inputs", "int(id < 1000) AS label", "0 AS fold"
    )
    features = [BinnedFeature("amount", [1_000.0], False)]
    with SharedBoosting(
        train_df, 3_000, features, [ModelSpec(TreeSettings())]
    ) as boosting:
        blocks = boosting._blocks
        boosting.grow_to(2)
        assert boosting._blocks is blocks
        blocks_with_margins = boosting._with_margins().collect()
    assert sum(len(labels) for _, labels, _, _ in blocks_with_margins) == 3_000
    for _, labels, _, (margins,) in blocks_with_margins:
        np.testing.assert_array_equal(np.sign(margins), 2 * labels - 1)
    assert not blocks.is_cached and not boosting._margins.is_cached
