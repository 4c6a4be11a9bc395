"""Derive predictions, customer risk rankings and labelled scores from churn probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.horizons import HORIZONS, SUPPORTED_STEPS, Horizon
from ebbwatch.operators.impute import impute_panel
from ebbwatch.operators.panel import drop_null_keys
from ebbwatch.operators.ranking import GROUP_SIZE_COL, POSITION_COL, with_position
from ebbwatch.operators.windows import (
    customer_history_window,
    label_columns,
    with_rolling_means,
)
from ebbwatch.schemas import KEY_COLUMNS

DECISION_THRESHOLD = 0.5
SCORE_KEY = ("horizon", *KEY_COLUMNS)


def predicted_class(probability_col: str = "probability") -> Column:
    """Return 1 if the probability is above the decision threshold, else 0."""
    return (F.col(probability_col) > DECISION_THRESHOLD).cast("int")


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep scores with a non-null key, a supported horizon and a probability in [0, 1]."""
    return drop_null_keys(score_log).filter(
        F.col("horizon").isin(*SUPPORTED_STEPS) & F.col("probability").between(0, 1)
    )


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid score for each horizon, customer and date."""
    return (
        filter_valid_scores(score_log)
        .groupBy(*SCORE_KEY)
        .agg(
            F.max("score_id").alias("score_id"),
            F.max_by("probability", "score_id").alias("probability"),
        )
    )


def get_actionable_scores(score_log: DataFrame, horizon: Horizon) -> DataFrame:
    """Return the horizon's latest scores in its test period, where the outcome is not yet known."""
    return get_latest_scores(
        horizon.test_rows(score_log).filter(F.col("horizon") == horizon.steps)
    )


def with_final_prediction(
    predictions: DataFrame, per: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Add ``final_prediction``: 1 if churn is predicted on any of the customer's dates.

    Expects each date to appear once per customer.
    """
    final_prediction = F.max("prediction").over(Window.partitionBy(*per))
    return predictions.withColumn("final_prediction", final_prediction)


def aggregate_customer_risks(scores: DataFrame) -> DataFrame:
    """Return the highest probability and its earliest date for each horizon and customer."""
    top_score = F.min(
        F.struct((-F.col("probability")).alias("rank"), "date", "probability")
    )
    return scores.groupBy("horizon", "customer_id").agg(
        top_score["probability"].alias("risk"), top_score["date"].alias("risk_date")
    )


def descending_risk_order() -> list[Column]:
    """Return the sort order for risk rankings: highest risk first, ties broken by customer id."""
    return [F.desc("risk"), F.asc("customer_id")]


def select_top_k_risks(risks: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` riskiest customers with their ``risk_rank``, ranking only those rows."""
    rank = F.row_number().over(
        Window.partitionBy("horizon").orderBy(*descending_risk_order())
    )
    return (
        risks.orderBy(*descending_risk_order()).limit(k).withColumn("risk_rank", rank)
    )


def select_top_risk_fraction(risks: DataFrame, fraction: float) -> DataFrame:
    """Return the riskiest ``fraction`` of customers with ``risk_rank``; scales to any row count."""
    return (
        with_position(risks, ["horizon"], descending_risk_order())
        .filter(F.col(POSITION_COL) < fraction * F.col(GROUP_SIZE_COL))
        .select(*risks.columns, (F.col(POSITION_COL) + 1).alias("risk_rank"))
    )


def get_active_customers(panel: DataFrame) -> DataFrame:
    """Return each customer's latest row, keeping only those where ``churn`` is 0."""
    is_latest = F.lead("date").over(customer_history_window()).isNull()
    flagged_df = panel.withColumn("_is_latest", is_latest)
    return flagged_df.filter(F.col("_is_latest") & (F.col("churn") == 0)).drop(
        "_is_latest"
    )


def compute_spend_at_risk(risks: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute active customers' recent monthly spend and expected loss per horizon and plan."""
    active_customers = get_active_customers(with_rolling_means(impute_panel(panel)))
    spend = F.coalesce("transaction_3m_avg", F.lit(0.0))
    return (
        active_customers.join(risks, "customer_id")
        .groupBy("horizon", "plan_type")
        .agg(
            F.count("*").alias("customers"),
            F.sum("risk").alias("expected_leavers"),
            F.sum(spend).alias("monthly_spend"),
            F.sum(spend * F.col("risk")).alias("expected_loss"),
        )
    )


def label_scores(score_log: DataFrame, raw_months: DataFrame) -> DataFrame:
    """Return the latest scores with their prediction, label, and monthly row's plan and churn.

    Scores without a monthly row or a binary label are dropped. The inputs are unioned and
    aggregated once, which deduplicates both and joins them in a single shuffle.
    """
    months = drop_null_keys(raw_months).select(
        *KEY_COLUMNS, "row_id", "plan_type", "churn"
    )
    scores = filter_valid_scores(score_log).select(
        *SCORE_KEY, "score_id", "probability"
    )
    unioned_df = months.unionByName(scores, allowMissingColumns=True)
    latest_probabilities = (
        F.max_by(
            "probability", F.when(F.col("horizon") == horizon.steps, F.col("score_id"))
        ).alias(f"probability_{horizon.name}")
        for horizon in HORIZONS
    )
    panel = (
        unioned_df.groupBy(*KEY_COLUMNS)
        .agg(
            F.max("row_id").alias("row_id"),
            F.max_by("plan_type", "row_id").alias("plan_type"),
            F.max_by("churn", "row_id").alias("churn"),
            *latest_probabilities,
        )
        .filter(F.col("row_id").isNotNull())
    )
    horizon_structs = (
        F.struct(
            F.lit(horizon.steps).alias("horizon"),
            F.col(f"probability_{horizon.name}").alias("probability"),
            F.col(horizon.label).alias("label"),
        )
        for horizon in HORIZONS
    )
    return (
        panel.withColumns(label_columns(customer_history_window()))
        .select(*KEY_COLUMNS, "plan_type", "churn", F.inline(F.array(*horizon_structs)))
        .filter(F.col("probability").isNotNull() & F.col("label").isin(0, 1))
        .withColumn("prediction", predicted_class())
    )
