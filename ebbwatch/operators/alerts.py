"""Churn alert metrics: lead time before churn, and stability between consecutive scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.months import month_index, month_start
from ebbwatch.operators.scores import predicted_class


def compute_lead_times(scores_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Count churned customers by horizon and calendar months from first alert to first churn.

    Only customers who were scored before they churned are included; ``lead_months`` is null if
    none of those scores raised an alert.
    """
    first_churn_df = (
        panel_df.filter(F.col("churn") == 1)
        .groupBy("customer_id")
        .agg(F.min("date").alias("left"))
    )
    lead_months = F.when(
        predicted_class() == 1, month_index("left") - month_index("date")
    )
    total_churners = F.sum("customers").over(Window.partitionBy("horizon"))
    return (
        scores_df.join(first_churn_df, "customer_id")
        .filter(F.col("date") < F.col("left"))
        .groupBy("customer_id", "horizon")
        .agg(F.max(lead_months).alias("lead_months"))
        .groupBy("horizon", "lead_months")
        .agg(F.count("*").alias("customers"))
        .withColumn("share", F.col("customers") / total_churners)
    )


def count_alert_transitions(scores_df: DataFrame) -> DataFrame:
    """Count alerts raised, kept and withdrawn since the previous score, by horizon and month."""
    customer_window = Window.partitionBy("customer_id", "horizon").orderBy("date")
    was_flagged = F.col("before") == 1
    is_flagged = predicted_class() == 1
    return (
        scores_df.withColumn("before", F.lag(predicted_class()).over(customer_window))
        .filter(F.col("before").isNotNull())
        .groupBy("horizon", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("score_count"),
            F.count_if(~was_flagged & is_flagged).alias("raised"),
            F.count_if(was_flagged & is_flagged).alias("kept"),
            F.count_if(was_flagged & ~is_flagged).alias("withdrawn"),
        )
        .withColumn(
            "kept_share", F.try_divide("kept", F.col("kept") + F.col("withdrawn"))
        )
    )
