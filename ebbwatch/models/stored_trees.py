"""Boosted-tree models loaded from a table with one row per node.

Node 0 is a tree's root. Node n has left child 2n+1 (values below its threshold) and right child
2n+2.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import sigmoid, softplus
from ebbwatch.models import tree_walk
from ebbwatch.models.tree_walk import Split, Tree
from ebbwatch.operators.features import get_feature_names
from ebbwatch.operators.metrics import confusion_counts, with_precision_recall
from ebbwatch.schemas import KEY_COLUMNS
from ebbwatch.sources.tables import create_local_df

# Every task holds a copy of the model, so its size is limited at load time.
MAX_NODES = 200_000


@dataclass(frozen=True)
class StoredTrees:
    """The ensemble for one horizon: its trees by ascending number, and its split feature names."""

    trees: dict[int, Tree]
    inputs: list[str]

    @classmethod
    def load(
        cls, nodes_df: DataFrame, horizon: int, max_nodes: int = MAX_NODES
    ) -> "StoredTrees":
        """Load one horizon's trees from a node table, raising ValueError above ``max_nodes``."""
        node_rows = nodes_df.filter(F.col("horizon") == horizon).take(max_nodes + 1)
        if len(node_rows) > max_nodes:
            raise ValueError(
                f"the model for horizon {horizon} has more than {max_nodes} nodes"
            )
        inputs = sorted({node.feature for node in node_rows} - {None})
        by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
        for node in node_rows:
            by_tree[node.tree_no][node.node_no] = node
        return cls(
            {
                tree_no: _build_tree(by_tree[tree_no], inputs)
                for tree_no in sorted(by_tree)
            },
            inputs,
        )

    def margin(self, df: DataFrame) -> Column:
        """Return the log-odds of churn for each row of ``df``."""
        return self._walk(tree_walk.margins, "double", df)

    def probability(self, df: DataFrame) -> Column:
        """Return the probability of churn for each row of ``df``."""
        return sigmoid(self.margin(df))

    def quality_after_each_tree(self, df: DataFrame, label_col: str) -> DataFrame:
        """Compute log-loss, precision and recall on labelled ``df`` after each boosting round."""
        staged_margins = self._walk(tree_walk.running_margins, "array<double>", df)
        margin = F.col("margin")
        loss = softplus(F.when(F.col("label") == 1, -margin).otherwise(margin))
        metrics_df = (
            df.select(
                F.col(label_col).alias("label"),
                F.posexplode(staged_margins).alias("index", "margin"),
            )
            .withColumn("prediction", (margin > 0).cast("int"))
            .groupBy("index")
            .agg(
                F.count("*").alias("rows"),
                F.avg(loss).alias("log_loss"),
                *confusion_counts(),
            )
        )
        tree_index_df = create_local_df(
            df.sparkSession, enumerate(self.trees), "index int, tree_no int"
        )
        return with_precision_recall(
            tree_index_df.join(metrics_df, "index", "left")
        ).select(
            "tree_no",
            F.coalesce("rows", F.lit(0)).alias("validation_rows"),
            "log_loss",
            "precision",
            "recall",
        )

    def top_reasons(self, df: DataFrame, count: int) -> DataFrame:
        """Return each row's top ``count`` features by absolute contribution to its log-odds.

        Each split on the decision path attributes the change in node weight to its split feature.
        """
        feature_names = F.lit(self.inputs).cast("array<string>")
        reasons = F.transform(
            self._walk(tree_walk.contributions, "array<double>", df),
            lambda contribution, index: F.struct(
                (-F.abs(contribution)).alias("rank"),
                index.alias("input"),
                contribution.alias("credit"),
            ),
        )
        non_null_reasons = F.filter(
            reasons, lambda reason: reason["credit"].isNotNull()
        )
        top_k = F.slice(F.sort_array(non_null_reasons), 1, count)
        return df.select(
            *KEY_COLUMNS, F.posexplode(top_k).alias("index", "reason")
        ).select(
            *KEY_COLUMNS,
            (F.col("index") + 1).alias("reason_rank"),
            F.get(feature_names, F.col("reason.input")).alias("feature"),
            F.col("reason.credit").alias("contribution"),
        )

    def _walk(
        self,
        kernel: Callable[[Sequence[Tree], pa.Array], pa.Array],
        return_type: str,
        df: DataFrame,
    ) -> Column:
        """Apply ``kernel`` as an Arrow UDF. Inputs that are not features of ``df`` are null."""
        trees = list(self.trees.values())
        features = get_feature_names(df)

        @F.arrow_udf(return_type)
        def walk_trees(batch: pa.Array) -> pa.Array:
            return kernel(trees, batch)

        input_cols = (
            F.col(name) if name in features else F.lit(None) for name in self.inputs
        )
        fields = (
            col.cast("double").alias(f"input_{i}") for i, col in enumerate(input_cols)
        )
        return walk_trees(F.struct(*fields))


def _build_tree(nodes: Mapping[int, Row], inputs: list[str]) -> Tree:
    """Build a tree from node rows. A path ends at a node with no feature or no matching child."""
    weights, leaf_contributions = [], []
    leaf_index_type = np.min_scalar_type(len(nodes)).type

    def add_leaf(
        weight: float, contributions: Mapping[str, float]
    ) -> np.unsignedinteger:
        weights.append(weight)
        leaf_contributions.append(
            [contributions.get(name, math.nan) for name in inputs]
        )
        return leaf_index_type(len(weights) - 1)

    def build_node(
        node: Row, contributions: Mapping[str, float]
    ) -> Split | np.unsignedinteger:
        if node.feature is None:
            return add_leaf(node.weight, contributions)
        branches = []
        for child in (nodes.get(2 * node.node_no + 1), nodes.get(2 * node.node_no + 2)):
            if child is None:
                branches.append(add_leaf(node.weight, contributions))
            else:
                contribution = contributions.get(node.feature, 0.0) + (
                    child.weight - node.weight
                )
                branches.append(
                    build_node(child, {**contributions, node.feature: contribution})
                )
        threshold = math.nan if node.threshold is None else node.threshold
        return Split(
            inputs.index(node.feature), threshold, node.missing_left, *branches
        )

    root = build_node(nodes[0], {}) if 0 in nodes else add_leaf(0.0, {})
    return Tree(root, np.array(weights), np.array(leaf_contributions))
