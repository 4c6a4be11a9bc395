"""Permutation feature importance, measured on held-out rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.models.boosting import ChurnModel
from ebbwatch.operators.metrics import confusion_counts, log_loss, with_precision_recall
from ebbwatch.schemas import KEY_COLUMNS

ROWS_PER_RING = 1_000


def with_permuted_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each row once unchanged, and once per feature with that feature permuted.

    ``_swapped`` names the permuted feature. Rows are hashed into small buckets and values are
    shifted cyclically within each, which permutes every column exactly without a global sort.
    """
    key_hash = F.xxhash64(*KEY_COLUMNS)
    num_buckets = max(1, math.ceil(rows.count() / ROWS_PER_RING))
    window = Window.partitionBy(F.pmod(key_hash, F.lit(num_buckets))).orderBy(
        key_hash, *KEY_COLUMNS
    )
    values = F.struct(*features)
    permuted_cols = {
        name: F.when(F.col("_swapped") == name, F.col("_donor")[name]).otherwise(
            F.col(name)
        )
        for name in features
    }
    return (
        rows.withColumn(
            "_donor",
            F.coalesce(F.lead(values).over(window), F.first(values).over(window)),
        )
        .withColumn("_swapped", F.explode(F.lit([None, *features])))
        .withColumns(permuted_cols)
        .drop("_donor")
    )


def compute_permutation_importance(model: ChurnModel, rows: DataFrame) -> DataFrame:
    """Compute log-loss and recall on labelled ``rows`` with each feature permuted in turn.

    Also reports the change in both metrics from the unpermuted baseline.
    """
    permuted_df = with_permuted_features(model.codes.encode(rows), model.features)
    metrics_df = with_precision_recall(
        model.score(permuted_df)
        .select(
            "_swapped", F.col(model.label).alias("label"), "probability", "prediction"
        )
        .groupBy(F.col("_swapped").alias("feature"))
        .agg(F.avg(log_loss()).alias("log_loss"), *confusion_counts())
    )
    is_baseline = F.col("feature").isNull()
    metrics_struct = F.struct("feature", "log_loss", "recall")
    return (
        metrics_df.agg(
            F.collect_list(F.when(~is_baseline, metrics_struct)).alias("permuted"),
            F.max(F.when(is_baseline, metrics_struct)).alias("intact"),
        )
        .select(F.inline("permuted"), "intact")
        .withColumns(
            {
                "loss_increase": F.col("log_loss") - F.col("intact.log_loss"),
                "recall_drop": F.col("intact.recall") - F.col("recall"),
            }
        )
        .drop("intact")
    )
