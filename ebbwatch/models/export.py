"""Export a trained model as a node table for portable scoring and explanation."""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.models.binned_trees import NodeArrays, feature_bin_offsets, to_bin_indices
from ebbwatch.models.boosting import ChurnModel, build_input_struct
from ebbwatch.schemas import TABLE_SCHEMAS
from ebbwatch.sources.tables import create_local_df

TRAVERSAL_BATCH_MULTIPLIER = 8


def export_nodes(spark: SparkSession, model: ChurnModel, horizon: int) -> DataFrame:
    """Convert the model to the ``tree_nodes`` schema, preserving its predictions on encoded rows.

    The schema supports only threshold splits, so a split on a one-hot category raises ValueError.
    """
    bin_offsets = feature_bin_offsets(model.inputs)
    records = []
    for tree_no, tree in enumerate(model.trees, start=1):
        for node, node_no in enumerate(_compute_node_ids(tree)):
            split = None, None, False
            if tree.child[node] != node:
                feature = model.inputs[tree.feature[node]]
                missing_bin = bin_offsets[tree.feature[node]]
                if feature.is_category:
                    raise ValueError(
                        f"a node table cannot test the category {feature.name}"
                    )
                # No finite value is below the lowest float, so it sends only missing values left.
                threshold = [-sys.float_info.max, *feature.cuts][
                    tree.high[node] - missing_bin
                ]
                split = feature.name, threshold, bool(tree.low[node] == missing_bin)
            records.append((horizon, tree_no, node_no, *split, tree.weight[node]))
    return create_local_df(spark, records, TABLE_SCHEMAS["tree_nodes"])


def count_rows_per_node(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Count the rows that reach each node, and how many of them are missing its split feature."""
    trees, features = model.trees, model.inputs
    node_ids = [_compute_node_ids(tree) for tree in trees]
    bin_offsets = feature_bin_offsets(features)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((2, len(tree.child)), np.int64) for tree in trees]
        for batch_group in itertools.batched(batches, TRAVERSAL_BATCH_MULTIPLIER):
            bins = to_bin_indices(
                features, pa.concat_batches(batch_group)["inputs"].flatten()
            )
            is_missing = bins.T == bin_offsets[:-1, None]
            for tree, (row_counts, missing_counts) in zip(trees, totals, strict=True):
                stack = [(0, np.ones(len(bins), bool))]
                while stack:
                    node, node_mask = stack.pop()
                    row_counts[node] += np.count_nonzero(node_mask)
                    if (child := tree.child[node]) != node:
                        missing_counts[node] += np.count_nonzero(
                            node_mask & is_missing[tree.feature[node]]
                        )
                        left_mask = node_mask & tree.goes_left(bins, node)
                        stack += (child, left_mask), (child + 1, node_mask ^ left_mask)
        for tree_no, (node_nos, counts) in enumerate(
            zip(node_ids, totals, strict=True), start=1
        ):
            columns = [[tree_no] * len(node_nos), node_nos, *counts]
            yield pa.record_batch(
                columns, ["tree_no", "node_no", "row_count", "missing_rows"]
            )

    return (
        df.select(build_input_struct(df, model.features, model.codes).alias("inputs"))
        .mapInArrow(
            count_partition,
            "tree_no long, node_no long, row_count long, missing_rows long",
        )
        .groupBy("tree_no", "node_no")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", "missing_rows")))
    )


def _compute_node_ids(tree: NodeArrays) -> list[int]:
    """Return each node's ID in the node table, where node n has children 2n+1 and 2n+2."""
    node_ids = [0] * len(tree.child)
    for node, child in enumerate(tree.child):
        if child != node:
            node_ids[child : child + 2] = 2 * node_ids[node] + 1, 2 * node_ids[node] + 2
    return node_ids
