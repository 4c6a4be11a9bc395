"""Descriptive churn analysis that provides a baseline for interpreting predictions."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import retention
from ebbwatch.plans.features import read_panel


def monthly_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn counts, reactivations and churn rate per plan."""
    return retention.churn_rates(read_panel(spark, data_dir))


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each signup cohort that has not yet churned after each month."""
    return retention.survival_by_cohort(read_panel(spark, data_dir))


def spend_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend trends before churn, to help choose rolling window sizes and horizons."""
    return retention.spend_before_departure(read_panel(spark, data_dir))


def forecast_customer_states(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Forecast how many current customers will be on each plan, or churned, in future months."""
    return retention.project_states(read_panel(spark, data_dir), months)
