"""Per-customer imputation of missing amounts and plans.

A missing amount is imputed with the customer's mean on the same plan, and a missing plan with their
most frequent plan. Imputed plans never contribute to the means, and non-null values never change.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbwatch.operators.skew import salted_left_join
from ebbwatch.operators.windows import unbounded_window, repartition_by_customer
from ebbwatch.schemas import UNKNOWN_PLAN


def mode_sort_key(value_col: str, count: Column) -> Column:
    """Return a sort key whose minimum is the most frequent non-null value, the lowest on ties."""
    return F.when(
        F.col(value_col).isNotNull(), F.struct((-count).alias("rank"), value_col)
    )


def expanding_window(*partition_cols: str) -> WindowSpec:
    """Return a date-ordered window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def running_plan_counts(plans: Sequence[str]) -> dict[str, Column]:
    """Return a temporary column per plan with the customer's running row count on that plan."""
    window = expanding_window("customer_id")
    return {
        f"_rows_on_plan_{code}": F.count_if(F.col("plan_type") == plan).over(window)
        for code, plan in enumerate(plans)
    }


def value_for_row_plan(col_by_plan: Mapping[str, str]) -> Column:
    """Return the value of the column mapped to the row's plan."""
    cases = (
        F.when(F.col("plan_type") == plan, F.col(name))
        for plan, name in col_by_plan.items()
    )
    return F.coalesce(*cases)


def most_frequent_plan(count_cols: Mapping[str, str]) -> Column:
    """Return the plan with the highest count, the lowest on ties, or null if all counts are 0."""
    max_count = F.greatest(F.lit(1), *count_cols.values())
    return F.coalesce(
        *(
            F.when(F.col(count_cols[plan]) == max_count, plan)
            for plan in sorted(count_cols)
        )
    )


def _impute_amount(plan_window: WindowSpec) -> Column:
    plan_mean = F.avg("transaction_amount").over(plan_window)
    return F.coalesce(
        "transaction_amount", F.when(F.col("plan_type").isNotNull(), plan_mean)
    )


def impute_panel(panel: DataFrame) -> DataFrame:
    """Impute a panel using each customer's full history.

    The result is partitioned by customer, so downstream feature windows need no shuffle.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("plan_type")
    plan_window = customer_window.rangeBetween(Window.currentRow, Window.currentRow)
    plan_mode = F.mode("plan_type", deterministic=True).over(
        unbounded_window(customer_window)
    )
    return panel.withColumns(
        {
            "transaction_amount": _impute_amount(plan_window),
            "plan_type": F.coalesce("plan_type", plan_mode, F.lit(UNKNOWN_PLAN)),
        }
    )


def impute_panel_point_in_time(
    panel: DataFrame, row_count: int = 0, plans: Sequence[str] | None = None
) -> DataFrame:
    """Impute a panel of about ``row_count`` rows using only data available as of each row's date.

    Passing ``plans``, which must cover every plan in the panel, avoids sorting by plan.
    """
    if plans:
        return _impute_with_running_stats(
            repartition_by_customer(panel, row_count), plans
        )
    plan_window = expanding_window("customer_id", "plan_type")
    # Running counts never decrease, so the minimum sort key so far identifies the current mode.
    plan_mode = F.min("_rank").over(expanding_window("customer_id"))["plan_type"]
    return (
        repartition_by_customer(panel, row_count)
        .withColumns(
            {
                "transaction_amount": _impute_amount(plan_window),
                "_rank": mode_sort_key("plan_type", F.count("*").over(plan_window)),
            }
        )
        .withColumn(
            "plan_type", F.coalesce("plan_type", plan_mode, F.lit(UNKNOWN_PLAN))
        )
        .drop("_rank")
    )


def _impute_with_running_stats(panel: DataFrame, plans: Sequence[str]) -> DataFrame:
    """Impute using a running count column and a running mean column for each plan."""
    amount = F.col("transaction_amount")
    plan = F.col("plan_type")
    window = expanding_window("customer_id")
    counts = running_plan_counts(plans)
    means = {
        f"_mean_on_plan_{code}": F.avg(F.when(plan == plan_name, amount)).over(window)
        for code, plan_name in enumerate(plans)
    }
    plan_mean = value_for_row_plan(dict(zip(plans, means, strict=True)))
    plan_mode = most_frequent_plan(dict(zip(plans, counts, strict=True)))
    imputed_cols = {
        "transaction_amount": F.coalesce(amount, plan_mean),
        "plan_type": F.coalesce(plan, plan_mode, F.lit(UNKNOWN_PLAN)),
    }
    return (
        panel.withColumns(counts | means)
        .withColumns(imputed_cols)
        .drop(*counts, *means)
    )


def plan_mode_from_counts(count_col: str) -> Column:
    """Return the customer's most frequent plan from the pre-aggregated counts in ``count_col``."""
    sort_key = mode_sort_key("plan_type", F.col(count_col))
    mode_key = F.min(sort_key).over(Window.partitionBy("customer_id"))
    return F.coalesce(mode_key["plan_type"], F.lit(UNKNOWN_PLAN))


def impute_raw_rows(df: DataFrame, row_id_col: str = "row_id") -> DataFrame:
    """Impute raw rows, tolerating arbitrary skew on ``customer_id``.

    Complete rows pass through without a shuffle, as do rows with a null customer, which are never
    treated as one group. ``keyed_amount`` is a stricter version of the imputed amount that is null
    wherever the original customer or plan is null.
    """
    customer = F.col("customer_id")
    plan = F.col("plan_type")
    amount = F.col("transaction_amount")
    fill_values_df = (
        df.filter(customer.isNotNull())
        .groupBy("customer_id", "plan_type")
        .agg(F.avg(amount).alias("mean"), F.count("*").alias("row_count"))
        .select(
            "customer_id",
            "plan_type",
            F.when(plan.isNotNull(), F.col("mean")).alias("_amount"),
            plan_mode_from_counts("row_count").alias("_plan"),
        )
    )
    is_imputable = customer.isNotNull() & (amount.isNull() | plan.isNull())
    joined_df = salted_left_join(
        df.filter(is_imputable),
        fill_values_df,
        ["customer_id", "plan_type"],
        row_id_col,
    )
    imputed_amount = F.coalesce(amount, "_amount")
    return (
        joined_df.unionByName(df.filter(~is_imputable), allowMissingColumns=True)
        .withColumn(
            "keyed_amount",
            F.when(customer.isNotNull() & plan.isNotNull(), imputed_amount),
        )
        .withColumns(
            {
                "transaction_amount": imputed_amount,
                "plan_type": F.coalesce(plan, "_plan"),
            }
        )
        .select(*df.columns, "keyed_amount")
    )
