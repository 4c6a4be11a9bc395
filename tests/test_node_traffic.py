"""Tests for counting the rows that reach each tree node."""

import numpy as np

from ebbwatch.models.binned_trees import BinnedFeature, NodeArrays
from ebbwatch.models.boosting import ChurnModel, TreeSettings
from ebbwatch.models.export import count_rows_per_node
from ebbwatch.operators.encode import CategoryCodes


def test_counts_rows_across_batches_without_restarting_traversal_per_level(spark):
    class NoDescendTree(NodeArrays):
        descend = None

    # Decision stump: missing values and values below 50,000 go to the left leaf.
    stump = NoDescendTree(
        *np.array([[0, 0, 0], [0, 0, 0], [1, 2, 2], [1, 1, 2]]), None, None
    )
    inputs = [BinnedFeature("amount", [50_000.0], False)]
    model = ChurnModel([stump], "churn_2m", inputs, CategoryCodes(), TreeSettings())
    df = spark.range(200_000, numPartitions=2).selectExpr(
        "if(id % 10 > 0, id, NULL) AS amount"
    )
    expected = [(1, 0, 200_000, 20_000), (1, 1, 65_000, 0), (1, 2, 135_000, 0)]
    assert sorted(count_rows_per_node(model, df).collect()) == expected
