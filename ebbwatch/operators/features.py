"""Feature engineering for churn models."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.months import calendar_features, month_index, month_start
from ebbwatch.horizons import HORIZONS, LABELS, Horizon
from ebbwatch.operators.encode import (
    CategoryCodes,
    fit_plan_ordinal_codes,
    fit_plan_one_hot_codes,
)
from ebbwatch.operators.impute import (
    impute_panel,
    impute_panel_point_in_time,
    mode_sort_key,
    most_frequent_plan,
    value_for_row_plan,
    running_plan_counts,
    expanding_window,
)
from ebbwatch.operators.panel import (
    keep_latest,
    drop_null_keys,
    nullify_non_finite_amounts,
)
from ebbwatch.operators.plan_history import (
    PLAN_MONTH_FEATURES,
    named_plan_month_features,
    plan_history_columns,
)
from ebbwatch.operators.windows import (
    LAG_AMOUNT_COLUMNS,
    ROLLING_MEAN_WIDTHS,
    customer_history_window,
    label_columns,
    recent_amounts,
    rolling_mean_columns,
)
from ebbwatch.schemas import KEY_COLUMNS, MONTHLY_SCHEMA, UNKNOWN_PLAN, require_columns
from ebbwatch.sources.workspace import persisted

NON_FEATURE_COLUMNS = (*KEY_COLUMNS, "churn", *LABELS)
SPEND_FEATURES = ("transaction_amount", *ROLLING_MEAN_WIDTHS)


def get_feature_names(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return all columns except keys, ``churn``, labels and those in ``exclude``.

    New columns therefore become features automatically.
    """
    return [
        name
        for name in df.columns
        if name not in NON_FEATURE_COLUMNS and name not in exclude
    ]


def drop_other_horizon_labels(df: DataFrame, horizon: Horizon) -> DataFrame:
    """Drop the labels of the other horizons."""
    return df.drop(*(label for label in LABELS if label != horizon.label))


def engineer_features(filled: DataFrame, codes: CategoryCodes) -> DataFrame:
    """Add labels and the calendar, rolling and plan-history features to an imputed panel.

    Ordinal plans are replaced by their codes, with one count column for each of the four codes.
    One-hot plans remain strings, with a count column named after each plan. Other columns pass
    through unchanged.

    Imputed values, the mode and plan counts use the customer's full history, including future
    rows. Use ``build_point_in_time_features`` where that leakage would inflate model metrics.
    """
    if "plan_type" in codes.one_hot:
        df = filled
        plan_months = named_plan_month_features(codes.one_hot["plan_type"])
    else:
        df = filled.withColumn("plan_type", codes.code("plan_type"))
        plan_months = PLAN_MONTH_FEATURES
    return _with_history_features(df, plan_history_columns(plan_months))


@contextmanager
def prepared(
    panel: DataFrame, named_plans: bool = False
) -> Iterator[tuple[DataFrame, CategoryCodes]]:
    """Impute a panel, fit its plan codes and yield the features and codes for use in the block.

    ``named_plans`` supports any number of plans. The imputed panel is cached while partitioned by
    customer, so neither fitting nor feature engineering shuffles it again.
    """
    with persisted(impute_panel(require_columns(panel, MONTHLY_SCHEMA))) as filled:
        codes = (
            fit_plan_one_hot_codes(filled)
            if named_plans
            else fit_plan_ordinal_codes(filled)
        )
        yield engineer_features(filled, codes), codes


def build_point_in_time_features(
    panel: DataFrame, row_count: int = 0, plans: Sequence[str] | None = None
) -> DataFrame:
    """Build labels, and features that use only data available as of each row's date.

    Plans remain strings. An approximate ``row_count`` keeps partition sizes constant as the panel
    grows. Passing a short ``plans`` list that covers every plan in the panel produces the same
    features with one sort instead of four.
    """
    filled = impute_panel_point_in_time(panel, row_count, plans)
    window = expanding_window("customer_id")
    if plans:
        return _with_running_plan_counts(filled, sorted({*plans, UNKNOWN_PLAN}))
    running_mode = F.min(mode_sort_key("plan_type", F.col("_on_plan"))).over(window)
    plan_history = {
        "plan_type_mode": running_mode["plan_type"],
        "months_seen": F.count("*").over(window),
        "months_on_plan": F.col("_on_plan"),
    }
    return (
        filled.withColumn(
            "_on_plan", F.count("*").over(expanding_window("customer_id", "plan_type"))
        )
        .transform(_with_history_features, plan_history)
        .drop("_on_plan")
    )


def _with_running_plan_counts(filled: DataFrame, plans: Sequence[str]) -> DataFrame:
    """Add point-in-time features using a running count for each of the imputed ``plans``."""
    counts = running_plan_counts(plans)
    count_col_by_plan = dict(zip(plans, counts, strict=True))
    plan_history = {
        "plan_type_mode": most_frequent_plan(count_col_by_plan),
        "months_seen": sum(map(F.col, counts)),
        "months_on_plan": F.coalesce(value_for_row_plan(count_col_by_plan), F.lit(0)),
    }
    return (
        _with_history_features(filled, counts).withColumns(plan_history).drop(*counts)
    )


def _with_history_features(
    filled: DataFrame, plan_history: dict[str, Column]
) -> DataFrame:
    """Add labels, calendar features, rolling means and ``plan_history`` in one window pass."""
    window = customer_history_window()
    derived_cols = calendar_features() | rolling_mean_columns(LAG_AMOUNT_COLUMNS)
    return (
        filled.withColumns(
            label_columns(window) | recent_amounts(window) | plan_history
        )
        .withColumns(derived_cols)
        .select(*filled.columns, *LABELS, *derived_cols, *plan_history)
    )


def build_calendar_month_features(df: DataFrame) -> DataFrame:
    """Build labels and rolling means over calendar months, so gaps do not widen the windows.

    Raw rows are first deduplicated to the latest row per customer and month.
    """
    valid_df = drop_null_keys(df).select(
        *KEY_COLUMNS,
        month_start("date").alias("month_start"),
        "row_id",
        "transaction_amount",
        "churn"
    )
    monthly_df = keep_latest(
        valid_df, ["customer_id", "month_start"], ["date", "row_id"]
    )
    month_window = Window.partitionBy("customer_id").orderBy("_month")
    labels = {
        horizon.label: F.max("churn").over(
            month_window.rangeBetween(horizon.steps, horizon.steps)
        )
        for horizon in HORIZONS
    }
    rolling_means = {
        name: F.avg("transaction_amount").over(month_window.rangeBetween(1 - width, 0))
        for name, width in ROLLING_MEAN_WIDTHS.items()
    }
    return (
        nullify_non_finite_amounts(monthly_df)
        .withColumn("_month", month_index("month_start"))
        .withColumns(labels | rolling_means)
        .drop("date", "row_id", "_month")
    )
