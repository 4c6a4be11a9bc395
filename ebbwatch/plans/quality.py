"""Data quality reports on the raw tables. Review them before relying on a trained model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.encode import profile_text_cardinality
from ebbwatch.operators.quality import (
    run_quality_checks,
    find_gaps,
    find_near_duplicate_ids,
    find_duplicate_keys,
    find_outlier_amounts,
    measure_imputation_errors,
    measure_label_lookahead,
)
from ebbwatch.operators.sketches import heavy_keys
from ebbwatch.plans.features import read_panel
from ebbwatch.sources.tables import read_table

TABLES_WITH_CATEGORIES = ("customer_months", "month_updates", "customer_profiles")


def validate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly rows with null or duplicate keys, invalid dates or missing values."""
    return run_quality_checks(read_table(spark, data_dir, "customer_months"))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer months, distinguishing exact duplicates from restatements."""
    return find_duplicate_keys(read_table(spark, data_dir, "customer_months"))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in customer histories, where row-based labels and means span too many months."""
    return find_gaps(read_table(spark, data_dir, "customer_months"))


def label_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actual look-ahead of row-based labels, to check whether gaps distort training."""
    return measure_label_lookahead(read_panel(spark, data_dir))


def lookalike_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely mistyped ids, which split one customer's history across multiple keys."""
    return find_near_duplicate_ids(read_table(spark, data_dir, "customer_months"))


def suspect_amounts(
    spark: SparkSession, data_dir: str, factor: float = 100.0
) -> DataFrame:
    """Report outlier amounts that are probably in the wrong unit.

    Each one inflates imputed values and seven months of rolling means.
    """
    return find_outlier_amounts(read_panel(spark, data_dir), factor)


def fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error of imputing amounts with a customer's plan mean, before and after churn."""
    return measure_imputation_errors(read_panel(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text column's exact cardinality and whether it can be ordinal-encoded."""
    reports = (
        profile_text_cardinality(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in TABLES_WITH_CATEGORIES
    )
    return reduce(DataFrame.unionByName, reports)


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Report heavy hitters, such as shared or placeholder ids, that skew per-customer features."""
    return heavy_keys(
        read_table(spark, data_dir, "customer_months"), "customer_id", min_share
    )
