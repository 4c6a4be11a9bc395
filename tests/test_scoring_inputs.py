"""Tests for how feature rows are batched and passed to the trees during scoring."""

import numpy as np

from ebbwatch.models.binned_trees import BinnedFeature, NodeArrays
from ebbwatch.models.boosting import ChurnModel, TreeSettings
from ebbwatch.operators.encode import CategoryCodes


def test_scoring_combines_batches_per_traversal_and_preserves_row_alignment(spark):
    class BatchSizeScaledTree(NodeArrays):
        def log_odds(self, test, size, root, depth):
            return size * NodeArrays.log_odds(self, test, size, root, depth)

    df = spark.range(95_000, numPartitions=1).selectExpr("id % 7 AS amount")
    fields = [0] * 3, [0] * 3, [1] * 3, [1, 1, 2], [0.0, -1, 1], [0] * 3
    stump = BatchSizeScaledTree(*map(np.array, fields))
    inputs = [BinnedFeature("amount", [2.0], False)]
    model = ChurnModel([stump], "label", inputs, CategoryCodes(), TreeSettings())
    (actual,) = df.select(model._margins(df, after_each_tree=False)).toArrow().columns
    ids = np.arange(95_000)
    expected = np.where(ids % 7 < 2, -1, 1) * np.where(ids < 80_000, 80_000, 15_000)
    np.testing.assert_array_equal(actual, expected)
