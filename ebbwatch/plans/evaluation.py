"""Jobs that evaluate logged scores against observed customer outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.months import month_start
from ebbwatch.horizons import (
    FIRST_VALIDATION_DATE,
    HORIZONS,
    SUPPORTED_STEPS,
    TWO_MONTHS,
)
from ebbwatch.models.calibration import fit_calibration
from ebbwatch.operators import alerts, campaigns, metrics
from ebbwatch.operators.retention import plan_or_unknown
from ebbwatch.operators.scores import get_latest_scores, label_scores
from ebbwatch.plans.features import read_panel
from ebbwatch.schemas import KEY_COLUMNS
from ebbwatch.session import map_concurrently
from ebbwatch.sources.outputs import HorizonOutputs
from ebbwatch.sources.tables import read_table, create_local_df
from ebbwatch.sources.workspace import checkpoint, unique_folder_path


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest logged scores that have a known label."""
    return label_scores(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "customer_months"),
    )


def precision_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each horizon's validation-month precision and recall and write its metrics file."""
    output_dir = output_dir or unique_folder_path(spark, "metrics")
    # Labels only look forward, so neither scan needs the months before validation.
    is_recent = F.col("date") >= FIRST_VALIDATION_DATE
    scores = label_scores(
        read_table(spark, data_dir, "score_log").filter(is_recent),
        read_table(spark, data_dir, "customer_months").filter(is_recent),
    )
    is_validation = F.coalesce(
        *(
            F.when(F.col("horizon") == h.steps, h.periods()["validation"])
            for h in HORIZONS
        )
    )
    report = metrics.evaluate(scores.filter(is_validation), ["horizon"])
    metrics_by_horizon = {row.horizon: row.asDict() for row in report.collect()}
    records = []
    for horizon in HORIZONS:
        default_metrics = dict.fromkeys(report.columns, 0) | {"horizon": horizon.steps}
        horizon_metrics = metrics_by_horizon.get(horizon.steps, default_metrics)
        outputs = HorizonOutputs(spark, output_dir, horizon)
        outputs.write_metrics(horizon_metrics)
        records.append(list((horizon_metrics | outputs.read_metrics()).values()))
    return create_local_df(spark, records, report.schema)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and average precision, recall, F1 and support for each horizon."""
    return metrics.class_report(read_labelled_scores(spark, data_dir), ["horizon"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at thresholds in 1% steps, to tune the default of 0.5."""
    return metrics.sweep_thresholds(read_labelled_scores(spark, data_dir), ["horizon"])


def metrics_by_month_and_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per month and plan, to find underperforming segments."""
    month = month_start("date").alias("month_start")
    plan = plan_or_unknown().alias("plan_type")
    return metrics.evaluate(
        read_labelled_scores(spark, data_dir), ["horizon", month, plan]
    )


def early_warning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate scores separately for active and already churned customers."""
    churn = F.col("churn")
    state = (
        F.when(churn == 0, "active").when(churn == 1, "churned").otherwise("unknown")
    )
    report = metrics.evaluate(
        read_labelled_scores(spark, data_dir),
        ["horizon", state.alias("customer_state")],
    )
    return report.withColumn(
        "label_rate", metrics.positive_count() / metrics.total_count()
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision and log loss per horizon."""
    return metrics.compute_ranking_metrics(
        read_labelled_scores(spark, data_dir), ["horizon"]
    )


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the churners captured and the predicted and actual churn rate per score decile."""
    return metrics.gains_by_decile(
        read_labelled_scores(spark, data_dir), ["horizon"], ties=KEY_COLUMNS
    )


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert lead time in months, if any, before each customer churned."""
    scores = get_latest_scores(read_table(spark, data_dir, "score_log"))
    return alerts.compute_lead_times(scores, read_panel(spark, data_dir))


def warning_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an alert persists to the next score.

    This indicates how reliable it is to flag a customer based on an alert in any single month.
    """
    return alerts.count_alert_transitions(
        get_latest_scores(read_table(spark, data_dir, "score_log"))
    )


def campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure uplift by comparing later churn of contacted and holdout groups per risk decile."""
    score_log = read_table(spark, data_dir, "score_log").filter(
        F.col("horizon") == TWO_MONTHS.steps
    )
    return campaigns.compute_uplift_by_decile(
        read_table(spark, data_dir, "retention_contacts"),
        get_latest_scores(score_log),
        read_panel(spark, data_dir).select(*KEY_COLUMNS, "churn"),
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration of the logged probabilities to observed churn for each horizon."""
    scores = read_labelled_scores(spark, data_dir)
    label_counts = checkpoint(metrics.count_labels_by_probability(scores, ["horizon"]))
    fits = map_concurrently(
        spark,
        lambda steps: fit_calibration(label_counts.filter(F.col("horizon") == steps)),
        SUPPORTED_STEPS,
    )
    return create_local_df(
        spark,
        [
            (steps, *fit)
            for steps, fit in zip(SUPPORTED_STEPS, fits, strict=True)
            if fit
        ],
        "horizon int, score_count bigint, slope double, intercept double, "
        "loss_before double, loss_after double",
    )
