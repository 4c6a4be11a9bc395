"""Classification metrics for rows with a binary ``label`` and a ``prediction`` or ``probability``.

Undefined ratios are 0, whereas MLlib's evaluators fail when a class is absent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import ratio_or_zero
from ebbwatch.operators.ranking import with_running_totals, with_tile

# Each cell of the confusion matrix, as (prediction, label).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
MIN_PROBABILITY = 1e-15


def confusion_counts(weight: Column | int = 1) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, weighting each row by ``weight``."""
    counts = []
    for name, (prediction, label) in CONFUSION_CELLS.items():
        in_cell = (F.col("prediction") == prediction) & (F.col("label") == label)
        counts.append(F.coalesce(F.sum(F.when(in_cell, weight)), F.lit(0)).alias(name))
    return counts


def total_count() -> Column:
    """Return the total number of rows in the confusion matrix."""
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def positive_count() -> Column:
    """Return the number of rows labelled 1 in the confusion matrix."""
    return F.col("tp") + F.col("fn")


def with_precision_recall(counts_df: DataFrame) -> DataFrame:
    """Add the positive class's ``precision`` and ``recall`` to confusion counts."""
    tp = F.col("tp")
    return counts_df.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + F.col("fp")),
            "recall": ratio_or_zero(tp, positive_count()),
        }
    )


def log_loss(label: Column | str = "label") -> Column:
    """Return the negative log of the probability assigned to ``label``, clipped to stay finite."""
    probability = F.col("probability")
    likelihood = F.when(F.equal_null(label, F.lit(1)), probability).otherwise(
        1 - probability
    )
    return -F.log(F.greatest(likelihood, F.lit(MIN_PROBABILITY)))


def evaluate(df: DataFrame, group_cols: Sequence[Column | str] = ()) -> DataFrame:
    """Compute confusion counts, precision and recall per group; always one row if ungrouped."""
    return with_precision_recall(df.groupBy(*group_cols).agg(*confusion_counts()))


def class_report(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages."""
    tp, fp, fn, tn = (F.col(name) for name in CONFUSION_CELLS)
    negative_metrics = _class_metrics(tn, fn, fp)
    positive_metrics = _class_metrics(tp, fp, fn)

    def average_metrics(pos_weight: Column | float) -> dict[str, Column]:
        means = {
            name: (1 - pos_weight) * negative_metrics[name]
            + pos_weight * positive_metrics[name]
            for name in ("precision", "recall", "f1")
        }
        return means | {"support": total_count()}

    metrics_by_class = {
        "0": negative_metrics,
        "1": positive_metrics,
        "macro": average_metrics(0.5),
        "weighted": average_metrics(ratio_or_zero(positive_count(), total_count())),
    }
    structs = (
        F.struct(
            F.lit(class_name).alias("class_name"),
            *(v.alias(name) for name, v in metrics.items())
        )
        for class_name, metrics in metrics_by_class.items()
    )
    counts_df = df.groupBy(*group_cols).agg(*confusion_counts())
    return counts_df.select(*group_cols, F.inline(F.array(*structs)))


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "support": tp + fn,
    }


def sweep_thresholds(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision and recall at each whole-percent threshold, 0 to 100.

    Rows are first bucketed by how many thresholds they exceed, so only the histogram is exploded.
    """
    probability = F.col("probability")
    # Compare against the nearest threshold to avoid floating-point errors such as 0.07 * 100 > 7.
    nearest_percent = F.rint(probability * 100)
    num_exceeded = nearest_percent.cast("int") + (
        probability > nearest_percent / 100
    ).cast("int")
    histogram_df = df.groupBy(
        *group_cols, "label", num_exceeded.alias("exceeded")
    ).count()
    return with_precision_recall(
        histogram_df.withColumn(
            "threshold_percent", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .withColumn(
            "prediction", (F.col("threshold_percent") < F.col("exceeded")).cast("int")
        )
        .groupBy(*group_cols, "threshold_percent")
        .agg(*confusion_counts(F.col("count")))
    )


def count_labels_by_probability(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct probability."""
    return df.groupBy(*group_cols, "probability").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def compute_ranking_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC (ties count as half), average precision and log loss."""
    cumulative_df = with_running_totals(
        count_labels_by_probability(df, group_cols),
        group_cols,
        [F.desc("probability")],
        ["positives", "negatives"],
    )
    # Cast to double because the pair count overflows a bigint long before the row count does.
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives").cast("double")
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    precision_sum = F.sum(positives * tp / (tp + fp))
    total_loss = F.sum(positives * log_loss(F.lit(1)) + negatives * log_loss(F.lit(0)))
    score_count = F.sum(F.col("positives") + F.col("negatives"))
    return cumulative_df.groupBy(*group_cols).agg(
        score_count.alias("score_count"),
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        F.try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
        (total_loss / score_count).alias("log_loss"),
    )


def gains_by_decile(
    df: DataFrame, group_cols: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Compute cumulative gains, lift and calibration per decile, highest churn risk first."""
    tiled_df = with_tile(
        df.select(*group_cols, *ties, "probability", "label"),
        group_cols,
        [F.desc("probability"), *ties],
        tiles=10,
        name="tile",
    )
    deciles_df = tiled_df.groupBy(*group_cols, (F.col("tile") + 1).alias("decile")).agg(
        F.count("*").alias("score_count"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg("probability").alias("mean_probability"),
    )
    window = Window.partitionBy(*group_cols)
    label_rate = F.col("positives") / F.col("score_count")
    total_positives = F.sum("positives").over(window)
    cumulative_positives = F.sum("positives").over(window.orderBy("decile"))
    return deciles_df.withColumns(
        {
            "label_rate": label_rate,
            "lift": F.try_divide(
                label_rate, total_positives / F.sum("score_count").over(window)
            ),
            "captured_share": F.try_divide(cumulative_positives, total_positives),
        }
    )
