"""Uplift of retention offers, measured against a randomised holdout group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.months import month_start
from ebbwatch.operators.ranking import with_tile
from ebbwatch.operators.scores import descending_risk_order


def get_first_contacts(contacts_df: DataFrame) -> DataFrame:
    """Return the ``month`` and ``is_held_out`` of each customer's first complete contact record."""
    first_contact = F.min(F.struct("contact_date", "contact_id", "is_held_out"))
    return (
        contacts_df.dropna(subset=["customer_id", "contact_date", "is_held_out"])
        .groupBy("customer_id")
        .agg(
            month_start(first_contact["contact_date"]).alias("month"),
            first_contact["is_held_out"].alias("is_held_out"),
        )
    )


def compute_uplift_by_decile(
    contacts_df: DataFrame, scores_df: DataFrame, panel_df: DataFrame
) -> DataFrame:
    """Compute the churn reduction of contacted versus held-out customers per risk decile.

    Decile 1 is the highest risk. Risk is the last score before the month of the first contact, and
    the outcome is the churn flag at the end of the month after that contact. ``scores_df`` and
    ``panel_df`` must have one row per customer and date.
    """
    contact_cols = ["customer_id", "month", "is_held_out"]
    risk_df = (
        get_first_contacts(contacts_df)
        .join(scores_df, "customer_id")
        .filter(F.col("date") < F.col("month"))
        .groupBy(*contact_cols)
        .agg(F.max_by("probability", "date").alias("risk"))
    )
    next_month_date = F.when(
        month_start("date") == F.add_months("month", 1), F.col("date")
    )
    outcomes_df = (
        risk_df.join(panel_df, "customer_id", "left")
        .groupBy(*contact_cols, "risk")
        .agg(F.max_by("churn", next_month_date).alias("outcome"))
    )
    contacted, held_out = (
        _outcome_for_group(is_held_out) for is_held_out in (False, True)
    )
    return (
        with_tile(outcomes_df, [], descending_risk_order(), 10, "tile")
        .groupBy((F.col("tile") + 1).alias("decile"))
        .agg(
            F.count("*").alias("customers"),
            F.count(contacted).alias("contacted"),
            F.count(held_out).alias("held_out"),
            F.avg(contacted).alias("contacted_rate"),
            F.avg(held_out).alias("held_out_rate"),
            (F.avg(held_out) - F.avg(contacted)).alias("effect"),
            F.sqrt(_rate_variance(contacted) + _rate_variance(held_out)).alias(
                "standard_error"
            ),
        )
    )


def _outcome_for_group(is_held_out: bool) -> Column:
    outcome = F.col("outcome")
    return F.when((F.col("is_held_out") == is_held_out) & outcome.isin(0, 1), outcome)


def _rate_variance(outcome: Column) -> Column:
    return F.try_divide(F.avg(outcome) * (1 - F.avg(outcome)), F.count(outcome))
