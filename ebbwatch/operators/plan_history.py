"""Plan-history features: which plans a customer has been on, and for how long."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.operators.encode import (
    MAX_ORDINAL_VALUES,
    fit_plan_ordinal_codes,
    make_column_suffix,
)
from ebbwatch.operators.impute import plan_mode_from_counts
from ebbwatch.operators.skew import salted_left_join
from ebbwatch.operators.windows import unbounded_window, customer_history_window
from ebbwatch.sources.workspace import checkpoint, persisted

# Maps each plan-count feature name to the plan code it counts.
PLAN_MONTH_FEATURES = {
    f"plan_{code}_months": code for code in range(MAX_ORDINAL_VALUES)
}


def named_plan_month_features(plans: Sequence[str]) -> dict[str, str]:
    """Map plan-count features, each named after its plan, to any number of ``plans``."""
    return {
        f"plan_{make_column_suffix(code, plan)}_months": plan
        for code, plan in enumerate(plans)
    }


def plan_history_columns(plan_months: Mapping[str, int | str]) -> dict[str, Column]:
    """Return the customer's plan mode and row count per plan, for encoded or named plans."""
    customer_window = unbounded_window(customer_history_window())
    return {
        "plan_type_mode": F.mode("plan_type", deterministic=True).over(customer_window),
        **{
            name: F.count_if(F.col("plan_type") == plan).over(customer_window)
            for name, plan in plan_months.items()
        },
    }


def aggregate_plan_usage(df: DataFrame) -> DataFrame:
    """Compute row count, distinct dates, mean amount and a mode flag per customer and plan."""
    usage_by_date_df = (
        df.filter(F.col("customer_id").isNotNull() & F.col("plan_type").isNotNull())
        .groupBy("customer_id", "plan_type", "date")
        .agg(
            F.count("*").alias("rows"),
            F.count("transaction_amount").alias("amounts"),
            F.sum("transaction_amount").alias("spend"),
        )
    )
    return (
        usage_by_date_df.repartition("customer_id")
        .groupBy("customer_id", "plan_type")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("date").alias("date_count"),
            F.try_divide(F.sum("spend"), F.sum("amounts")).alias("mean_amount"),
        )
        .withColumn("is_mode", F.col("plan_type") == plan_mode_from_counts("row_count"))
    )


def with_plan_history(df: DataFrame, row_id_col: str = "row_id") -> DataFrame:
    """Encode the plans of raw rows and add the customer's plan mode and date count per plan.

    Duplicates are pre-aggregated before grouping by customer, and the summaries are joined back
    with a salted join, so arbitrary skew on ``customer_id`` is tolerated.
    """
    df = df.filter(F.col("customer_id").isNotNull())
    imputed_plan = F.coalesce("plan_type", "_usual")
    plan_dates_df = (
        df.groupBy("customer_id", "plan_type", "date")
        .count()
        .repartition("customer_id")
        .withColumn(
            "_rows", F.sum("count").over(Window.partitionBy("customer_id", "plan_type"))
        )
        .withColumn("_usual", plan_mode_from_counts("_rows"))
        .select("customer_id", "_usual", imputed_plan.alias("plan_type"), "date")
        .distinct()
    )
    with persisted(plan_dates_df):
        codes = fit_plan_ordinal_codes(plan_dates_df)
        plan_code = codes.code("plan_type")
        # Imputing nulls with the mode only increases its count, so the mode is unchanged.
        mode_code = F.max(F.when(F.col("plan_type") == F.col("_usual"), plan_code))
        month_counts = (
            F.count(F.when(plan_code == code, F.col("date"))).alias(name)
            for name, code in PLAN_MONTH_FEATURES.items()
        )
        summaries_df = checkpoint(
            plan_dates_df.groupBy("customer_id", "_usual").agg(
                mode_code.alias("plan_type_mode"), *month_counts
            )
        )
    joined_df = salted_left_join(df, summaries_df, ["customer_id"], row_id_col)
    return codes.encode(joined_df.withColumn("plan_type", imputed_plan)).drop("_usual")
