"""The gradient-boosted churn model: its trees and the preprocessing state needed for scoring."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from ebbwatch.functions.numbers import sigmoid, softplus
from ebbwatch.models.binned_trees import (
    BinnedFeature,
    NodeArrays,
    make_split_evaluator,
    to_bin_indices,
)
from ebbwatch.models.shared_boosting import ModelSpec, SharedBoosting, TreeSettings
from ebbwatch.models.thresholds import compute_bin_thresholds
from ebbwatch.operators.encode import CategoryCodes
from ebbwatch.operators.features import get_feature_names
from ebbwatch.operators.metrics import evaluate
from ebbwatch.operators.scores import predicted_class
from ebbwatch.schemas import KEY_COLUMNS, SchemaError
from ebbwatch.sources import files

# Number of counts collected per feature in one threshold scan, regardless of cardinality.
COLLECTED_VALUES = 50_000
# Score several batches at once: for a single batch, traversal overhead exceeds split evaluation.
SCORING_BATCH_MULTIPLIER = 8

DEFAULT_TREE_SETTINGS = TreeSettings()
# Each tree level takes one pass over the data. This ensemble needs a fifth of the default's passes.
COMPACT_TREE_SETTINGS = TreeSettings(max_depth=5, trees=20)


def build_input_struct(
    rows: DataFrame, feature_names: Sequence[str], codes: CategoryCodes
) -> Column:
    """Build a struct of the features, casting one-hot columns to string and the rest to double.

    Ordinal columns may be strings or already encoded. Raises ``SchemaError`` for missing columns
    and for any other non-numeric column.
    """
    column_types = {field.name: field.dataType for field in rows.schema}
    if missing := [name for name in feature_names if name not in column_types]:
        raise SchemaError(f"the input lacks the features {missing}")

    def cast_feature(name: str) -> Column:
        if name in codes.one_hot:
            return F.col(name).cast("string")
        if isinstance(column_types[name], NumericType | BooleanType):
            return F.col(name).cast("double")
        if name in codes.ordinal:
            return codes.code(name).cast("double")
        raise SchemaError(f"features must be numeric; encode or drop {name}")

    return F.struct(*(cast_feature(name).alias(name) for name in feature_names))


def bin_features(
    rows: DataFrame, codes: CategoryCodes, settings: TreeSettings
) -> list[BinnedFeature]:
    """Compute bins for each feature: one per value if categorical, or quantile bins if numeric.

    Quantiles are exact and computed over all rows, so they do not depend on partitioning.
    """
    feature_names = get_feature_names(rows)
    inputs_df = rows.select(
        build_input_struct(rows, feature_names, codes).alias("inputs")
    )
    numeric_df = inputs_df.select("inputs.*").drop(*codes.one_hot)
    thresholds = compute_bin_thresholds(numeric_df, settings.max_bins, COLLECTED_VALUES)
    return [
        (
            BinnedFeature(name, codes.one_hot[name], is_category=True)
            if name in codes.one_hot
            else BinnedFeature(name, thresholds[name], False)
        )
        for name in feature_names
    ]


def build_training_examples(
    rows: DataFrame,
    inputs: Sequence[BinnedFeature],
    codes: CategoryCodes,
    label: str,
    fold: Column,
) -> DataFrame:
    """Select the ``inputs``, ``label`` and ``fold`` columns required for boosting."""
    input_struct = build_input_struct(rows, [feature.name for feature in inputs], codes)
    return rows.select(input_struct, label, fold).toDF("inputs", "label", "fold")


@dataclass(frozen=True)
class ChurnModel:
    """Fitted trees with their label, binned inputs, category codes and settings."""

    trees: list[NodeArrays]
    label: str
    inputs: list[BinnedFeature]
    codes: CategoryCodes
    settings: TreeSettings

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        label: str,
        codes: CategoryCodes,
        settings: TreeSettings,
        inputs: list[BinnedFeature] | None = None,
    ) -> "ChurnModel":
        """Fit a model for ``label`` on all feature columns, encoding categories with ``codes``.

        Pass ``inputs`` to reuse another model's bins. If ``rows`` is empty, the model has no trees
        and raises an error when it scores a row.
        """
        inputs = inputs or bin_features(rows, codes, settings)
        trees = []
        if num_rows := rows.count():
            training_df = build_training_examples(
                rows, inputs, codes, label, fold=F.lit(0)
            )
            with SharedBoosting(
                training_df, num_rows, inputs, [ModelSpec(settings)]
            ) as booster:
                booster.grow_to(settings.trees)
            (trees,) = booster.trees
        return cls(trees, label, inputs, codes, settings)

    @property
    def features(self) -> list[str]:
        """The input feature names, in order."""
        return [feature.name for feature in self.inputs]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to every row, even those with null features."""
        scored_df = rows.withColumn(
            "probability", sigmoid(self._margins(rows, after_each_tree=False))
        )
        return scored_df.withColumn("prediction", predicted_class())

    def evaluate(self, rows: DataFrame) -> DataFrame:
        """Return one row of confusion matrix counts, precision and recall for labelled ``rows``."""
        return evaluate(
            self.score(rows).select(F.col(self.label).alias("label"), "prediction")
        )

    def loss_after_each_tree(self, rows: DataFrame) -> list[float]:
        """Return the mean log-loss on labelled ``rows`` after each tree, or ``[]`` if empty."""
        margins = F.posexplode(self._margins(rows, after_each_tree=True)).alias(
            "tree", "margin"
        )
        row_loss = softplus((1 - 2 * F.col(self.label)) * F.col("margin"))
        loss_df = rows.select(self.label, margins).groupBy("tree").agg(F.avg(row_loss))
        return [loss for _, loss in sorted(loss_df.collect())]

    def importances(self) -> dict[str, float]:
        """Return each feature's share of total split gain, sorted descending, then by name."""
        gains = np.zeros(len(self.inputs))
        for tree in self.trees:
            np.add.at(gains, tree.feature, tree.gain)
        gain_shares = zip(
            self.features, (gains / (gains.sum() or 1)).tolist(), strict=True
        )
        return dict(sorted(gain_shares, key=lambda item: (-item[1], item[0])))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a single file in ``folder``, atomically replacing any existing one."""
        payload = {
            "label": self.label,
            "settings": asdict(self.settings),
            "codes": asdict(self.codes),
            "features": [feature._asdict() for feature in self.inputs],
            "trees": [
                {name: values.tolist() for name, values in tree._asdict().items()}
                for tree in self.trees
            ],
        }
        files.write_json(spark, f"{folder}/model.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ChurnModel":
        """Read a model written by ``save``."""
        payload = files.read_json(spark, f"{folder}/model.json")
        return cls(
            [
                NodeArrays(*(np.array(tree[name]) for name in NodeArrays._fields))
                for tree in payload["trees"]
            ],
            payload["label"],
            [BinnedFeature(**feature) for feature in payload["features"]],
            CategoryCodes(**payload["codes"]),
            TreeSettings(**payload["settings"]),
        )

    def _margins(self, rows: DataFrame, after_each_tree: bool) -> Column:
        trees = self.trees
        features = self.inputs
        depth = self.settings.max_depth

        def predict_margins(batches: Sequence[np.ndarray]) -> pa.Array:
            if not trees:
                raise ValueError(
                    "the model had no rows to train on, and cannot score any"
                )
            bin_indices = np.hstack(batches).T
            evaluate_split = make_split_evaluator(bin_indices)
            tree_outputs = (
                tree.log_odds(evaluate_split, len(bin_indices), 0, depth)
                for tree in trees
            )
            if not after_each_tree:
                return pa.array(sum(tree_outputs))
            cumulative_margins = np.column_stack(
                list(itertools.accumulate(tree_outputs))
            )
            offsets = np.arange(len(bin_indices) + 1, dtype=np.int32) * len(trees)
            return pa.ListArray.from_arrays(offsets, cumulative_margins.ravel())

        @F.arrow_udf("array<double>" if after_each_tree else "double")
        def margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            binned_batches = (
                to_bin_indices(features, batch.flatten()).T for batch in batches
            )
            batches_per_call = 1 if after_each_tree else SCORING_BATCH_MULTIPLIER
            return map(
                predict_margins, itertools.batched(binned_batches, batches_per_call)
            )

        return margins(build_input_struct(rows, self.features, self.codes))
