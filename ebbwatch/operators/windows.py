"""Look-ahead labels, rolling means, and skew-aware windowing that parallelizes hot keys."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import integer_divide
from ebbwatch.horizons import HORIZONS
from ebbwatch.operators.ranking import POSITION_COL, with_position
from ebbwatch.operators.skew import HotKeys

# Maps each rolling mean column of spend to its window size in periods.
ROLLING_MEAN_WIDTHS = {f"transaction_{width}m_avg": width for width in range(3, 8)}
MAX_ROLLING_WIDTH = max(ROLLING_MEAN_WIDTHS.values())
LAG_AMOUNT_COLUMNS = tuple(f"_amount_{lag}" for lag in range(MAX_ROLLING_WIDTH))
# Chained windows buffer a task's rows in memory once per sort.
ROWS_PER_WINDOW_TASK = 500_000


def repartition_by_customer(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition by customer, exceeding the shuffle partition count if ``row_count`` needs it."""
    num_partitions = math.ceil(row_count / ROWS_PER_WINDOW_TASK)
    if num_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(num_partitions, "customer_id")
    return rows.repartition("customer_id")


def customer_history_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by date.

    Intended for tables with one row per customer and date, where the date range bounds partition
    size. Raw data has no such bound and should use ``with_sliding_columns``.
    """
    return Window.partitionBy("customer_id").orderBy("date")


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the whole partition.

    Keeping the ordering lets Spark evaluate it in the same pass as the ordered window.
    """
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def label_columns(history: WindowSpec) -> dict[str, Column]:
    """Return each horizon's label column: the churn flag ``horizon.steps`` rows ahead."""
    return {
        horizon.label: F.lead("churn", horizon.steps).over(history)
        for horizon in HORIZONS
    }


def recent_amounts(history: WindowSpec) -> dict[str, Column]:
    """Return the temporary ``LAG_AMOUNT_COLUMNS`` for the widest rolling mean, newest first.

    Spark evaluates a few lags much faster than it re-aggregates five sliding frames per row.
    """
    amount = F.col("transaction_amount")
    return {
        name: F.lag(amount, lag).over(history) if lag else amount
        for lag, name in enumerate(LAG_AMOUNT_COLUMNS)
    }


def rolling_mean_columns(amounts: Iterable[Column | str]) -> dict[str, Column]:
    """Return the rolling means of ``amounts``, which must be ordered newest first.

    Nulls count toward the window size but are excluded from the mean.
    """
    total = F.lit(0.0)
    non_null_count = F.lit(0)
    means_by_width = {}
    for width, amount in enumerate(amounts, start=1):
        total += F.coalesce(amount, F.lit(0.0))
        non_null_count += F.isnotnull(amount).cast("int")
        means_by_width[width] = F.try_divide(total, non_null_count)
    return {name: means_by_width[width] for name, width in ROLLING_MEAN_WIDTHS.items()}


def with_rolling_means(panel: DataFrame) -> DataFrame:
    """Add the rolling means of spend to a table with one row per customer and date."""
    return (
        panel.withColumns(recent_amounts(customer_history_window()))
        .withColumns(rolling_mean_columns(LAG_AMOUNT_COLUMNS))
        .drop(*LAG_AMOUNT_COLUMNS)
    )


def with_sliding_columns(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` rows back and ``after`` rows ahead.

    For a non-null ``key`` and a unique ``order_by``, the result equals that of a plain window, but
    hot keys are split into consecutive slices that are processed independently. Each slice is
    padded with copies of the neighbouring rows that its window frames need.
    """
    hot_keys = HotKeys.find(rows, key)
    if not hot_keys.slices:
        return rows.withColumns(
            build_columns(Window.partitionBy(key).orderBy(*order_by))
        )

    def slice_id_at(offset: int) -> Column:
        return integer_divide(F.col(POSITION_COL) + offset, F.lit(hot_keys.slice_rows))

    sliced_df = (
        with_position(rows.filter(hot_keys.is_hot()), [key], order_by)
        .withColumn(
            "_slice", F.explode(F.sequence(slice_id_at(-after), slice_id_at(before)))
        )
        .select(
            *rows.columns,
            "_slice",
            (F.col("_slice") != slice_id_at(0)).alias("_borrowed"),
        )
    )
    unsliced_df = rows.filter(~hot_keys.is_hot()).withColumns(
        {"_slice": F.lit(0), "_borrowed": F.lit(False)}
    )
    return (
        unsliced_df.unionByName(sliced_df)
        .withColumns(
            build_columns(Window.partitionBy(key, "_slice").orderBy(*order_by))
        )
        .filter(~F.col("_borrowed"))
        .drop("_slice", "_borrowed")
    )
