"""Data quality checks that validate raw monthly rows against the jobs' assumptions."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.months import month_index, month_start
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.horizons import SUPPORTED_STEPS
from ebbwatch.operators.impute import mode_sort_key
from ebbwatch.operators.panel import drop_null_keys, nullify_non_finite_amounts
from ebbwatch.operators.windows import unbounded_window, customer_history_window
from ebbwatch.schemas import KEY_COLUMNS, TABLE_SCHEMAS, require_columns


def run_quality_checks(df: DataFrame) -> DataFrame:
    """Return one row per check, with its failure count and the first failing row id."""
    require_columns(df, TABLE_SCHEMAS["customer_months"])
    failure_conditions = {
        "null_customer": F.col("customer_id").isNull(),
        "null_date": F.col("date").isNull(),
        "not_month_start": F.dayofmonth("date") != 1,
        "missing_amount": finite_or_null(F.col("transaction_amount")).isNull(),
        "missing_plan": F.col("plan_type").isNull(),
        "bad_churn": F.col("churn").isNull() | ~F.col("churn").isin(0, 1),
    }
    check_structs = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(condition).alias("bad_rows"),
            F.count("*").alias("total_rows"),
            F.min(F.when(condition, F.col("row_id"))).alias("first_row_id"),
        )
        for name, condition in failure_conditions.items()
    )
    row_checks = df.agg(F.array(*check_structs).alias("checks")).select(
        F.inline("checks")
    )
    return row_checks.unionByName(_check_superseded(df)).withColumn(
        "passed", F.col("bad_rows") == 0
    )


def _check_superseded(df: DataFrame) -> DataFrame:
    key_counts = df.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("row_id").alias("oldest")
    )
    row_count = F.col("copies")
    is_duplicate = (
        F.col("customer_id").isNotNull() & F.col("date").isNotNull() & (row_count > 1)
    )
    return key_counts.agg(
        F.lit("superseded").alias("check_name"),
        F.coalesce(F.sum(F.when(is_duplicate, row_count - 1)), F.lit(0)).alias(
            "bad_rows"
        ),
        F.coalesce(F.sum(row_count), F.lit(0)).alias("total_rows"),
        F.min(F.when(is_duplicate, F.col("oldest"))).alias("first_row_id"),
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return duplicate (customer, date) keys with the number of distinct versions of each."""
    versions = (
        nullify_non_finite_amounts(drop_null_keys(df))
        .groupBy(*KEY_COLUMNS, "transaction_amount", "plan_type", "churn")
        .agg(F.count("*").alias("copies"), F.max("row_id").alias("newest"))
    )
    return (
        versions.groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            (~F.min("churn").eqNullSafe(F.max("churn"))).alias("churn_conflict"),
            F.max("newest").alias("kept_row_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_gaps(df: DataFrame) -> DataFrame:
    """Return each range of missing calendar months within a customer's history."""
    months = (
        drop_null_keys(df)
        .select("customer_id", month_start("date").alias("month"))
        .distinct()
    )
    next_month = F.lead("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    return (
        months.withColumn("resumed", next_month)
        .select(
            "customer_id",
            F.add_months("month", 1).alias("gap_start"),
            F.add_months("resumed", -1).alias("gap_end"),
            (month_index("resumed") - month_index("month") - 1).alias("missing_months"),
        )
        .filter(F.col("missing_months") > 0)
    )


def measure_label_lookahead(panel: DataFrame) -> DataFrame:
    """Return the label count and churn rate per horizon and look-ahead in calendar months."""
    history = customer_history_window()
    label_structs = (
        F.struct(
            F.lit(steps).alias("horizon"),
            F.lead("date", steps).over(history).alias("label_date"),
            F.lead("churn", steps).over(history).alias("label"),
        )
        for steps in SUPPORTED_STEPS
    )
    months_ahead = month_index("label_date") - month_index("date")
    return (
        panel.select("date", F.array(*label_structs).alias("outcomes"))
        .select("date", F.inline("outcomes"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("horizon", months_ahead.alias("months_ahead"))
        .agg(F.count("*").alias("row_count"), F.avg("label").alias("label_rate"))
    )


def find_near_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return ids that differ from a more frequent id only in ASCII case or surrounding spaces."""
    normalized_id = F.translate(
        F.trim("customer_id"), string.ascii_uppercase, string.ascii_lowercase
    )
    id_counts = (
        df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", normalized_id)
    )
    most_frequent = F.min(mode_sort_key("customer_id", F.col("row_count")))
    canonical_ids = (
        id_counts.groupBy("folded")
        .agg(
            most_frequent["customer_id"].alias("likely_id"),
            F.max("row_count").alias("likely_id_rows"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return (
        id_counts.join(canonical_ids, "folded")
        .filter(F.col("customer_id") != F.col("likely_id"))
        .drop("folded", "spellings")
    )


def find_outlier_amounts(panel: DataFrame, factor: float) -> DataFrame:
    """Return amounts that are at least ``factor`` times the customer's median positive amount."""
    amount = F.col("transaction_amount")
    return (
        panel.filter(amount > 0)
        .select(*KEY_COLUMNS, amount)
        .withColumn(
            "usual_amount", F.median(amount).over(Window.partitionBy("customer_id"))
        )
        .filter(amount >= factor * F.col("usual_amount"))
    )


def measure_imputation_errors(panel: DataFrame) -> DataFrame:
    """Measure the error of two imputation strategies on known amounts, per plan and churn flag.

    Each amount with an earlier one on the same plan is held out in turn. It is estimated by the
    customer's leave-one-out mean on that plan, as the pipeline does, and by the previous amount.
    """
    amount = F.col("transaction_amount")
    plan_window = Window.partitionBy("customer_id", "plan_type").orderBy("date")
    total = F.sum(amount).over(unbounded_window(plan_window))
    count = F.count("*").over(unbounded_window(plan_window))
    estimates = {
        "plan_mean": F.try_divide(total - amount, count - 1),
        "previous_amount": F.lag(amount).over(plan_window),
    }
    return (
        panel.filter(
            amount.isNotNull()
            & F.col("plan_type").isNotNull()
            & F.col("churn").isin(0, 1)
        )
        .withColumns(estimates)
        .filter(F.col("previous_amount").isNotNull())
        .groupBy("plan_type", "churn")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(amount).alias("mean_amount"),
            F.avg(F.col("plan_mean") - amount).alias("plan_mean_bias"),
            *(
                F.avg(F.abs(F.col(name) - amount)).alias(f"{name}_error")
                for name in estimates
            ),
        )
    )
