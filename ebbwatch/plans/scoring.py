"""Batch scoring with imported models, and business reports built from the score log."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import sigmoid
from ebbwatch.horizons import HORIZONS, TWO_MONTHS
from ebbwatch.models.dependence import compute_partial_dependence
from ebbwatch.models.stored_trees import StoredTrees
from ebbwatch.operators.features import (
    get_feature_names,
    drop_other_horizon_labels,
    prepared,
)
from ebbwatch.operators.scores import (
    SCORE_KEY,
    get_latest_scores,
    aggregate_customer_risks,
    predicted_class,
    get_actionable_scores,
    compute_spend_at_risk,
    get_active_customers,
    select_top_k_risks,
    select_top_risk_fraction,
    with_final_prediction,
)
from ebbwatch.operators.windows import customer_history_window, label_columns
from ebbwatch.plans.features import prepare_period_features, read_panel
from ebbwatch.schemas import KEY_COLUMNS
from ebbwatch.sources.outputs import HorizonOutputs
from ebbwatch.sources.tables import read_table, write_table
from ebbwatch.sources.workspace import checkpoint, unique_folder_path

SHORTLIST_COLUMNS = ("horizon", "risk_rank", "customer_id", "risk", "risk_date")


def score_stored_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the full history with each horizon's imported boosted-tree model."""
    output_dir = output_dir or unique_folder_path(spark, "stored-tree-scores")
    nodes_df = read_table(spark, data_dir, "tree_nodes")
    with prepared(read_panel(spark, data_dir)) as (features_df, _):
        score_columns = []
        for horizon in HORIZONS:
            margin = StoredTrees.load(nodes_df, horizon.steps).margin(features_df)
            score_columns += [
                sigmoid(margin).alias(f"probability_{horizon.steps}m"),
                (margin > 0).cast("int").alias(f"prediction_{horizon.steps}m"),
            ]
        return write_table(
            features_df.select(*KEY_COLUMNS, *score_columns), f"{output_dir}/scores"
        )


def stored_trees_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each imported model's validation metrics after every tree, to tune the tree count."""
    is_validation = reduce(
        operator.or_, (horizon.periods()["validation"] for horizon in HORIZONS)
    )
    features_df = prepare_period_features(spark, data_dir, is_validation)
    nodes_df = read_table(spark, data_dir, "tree_nodes")
    curves = (
        StoredTrees.load(nodes_df, horizon.steps)
        .quality_after_each_tree(horizon.validation_rows(features_df), horizon.label)
        .select(F.lit(horizon.steps).alias("horizon"), "*")
        for horizon in HORIZONS
    )
    return reduce(DataFrame.unionByName, curves)


def explain_stored_scores(
    spark: SparkSession, data_dir: str, reasons: int = 3
) -> DataFrame:
    """Return each test row's top feature contributions under the imported two-month model."""
    model = StoredTrees.load(
        read_table(spark, data_dir, "tree_nodes"), TWO_MONTHS.steps
    )
    return model.top_reasons(
        prepare_period_features(spark, data_dir, TWO_MONTHS.periods()["test"]), reasons
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imported two-month model's mean risk at each feature's nine deciles."""
    model = StoredTrees.load(
        read_table(spark, data_dir, "tree_nodes"), TWO_MONTHS.steps
    )
    test_df = prepare_period_features(spark, data_dir, TWO_MONTHS.periods()["test"])
    return compute_partial_dependence(model, test_df, get_feature_names(test_df))


def final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest predictions, flagging per horizon customers positive in any month."""
    scores_df = get_latest_scores(read_table(spark, data_dir, "score_log"))
    predictions_df = scores_df.select(*SCORE_KEY, predicted_class().alias("prediction"))
    return with_final_prediction(predictions_df, per=["horizon", "customer_id"])


def top_k_at_risk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` customers most likely to churn per horizon, for a retention campaign."""
    score_log_df = read_table(spark, data_dir, "score_log")
    shortlists = (
        select_top_k_risks(
            aggregate_customer_risks(get_actionable_scores(score_log_df, horizon)), k
        )
        for horizon in HORIZONS
    )
    return reduce(DataFrame.unionByName, shortlists).select(*SHORTLIST_COLUMNS)


def expected_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-risk active customers per horizon, sized by the expected churn rate.

    The rate is measured on the validation month's active customers, so the list size holds even
    if the scores are miscalibrated. Customers who have already churned are excluded.
    """
    panel_df = checkpoint(read_panel(spark, data_dir).select(*KEY_COLUMNS, "churn"))
    active_months_df = panel_df.withColumns(
        label_columns(customer_history_window())
    ).filter(F.col("churn") == 0)
    churn_rates = active_months_df.agg(
        *(
            F.avg(
                F.when(
                    horizon.periods()["validation"] & horizon.is_labelled(),
                    F.col(horizon.label),
                )
            )
            for horizon in HORIZONS
        )
    ).first()
    score_log_df = read_table(spark, data_dir, "score_log")
    active_customers_df = get_active_customers(panel_df)
    shortlists = []
    for horizon, churn_rate in zip(HORIZONS, churn_rates, strict=True):
        risks_df = aggregate_customer_risks(
            get_actionable_scores(score_log_df, horizon)
        )
        shortlists.append(
            select_top_risk_fraction(
                risks_df.join(active_customers_df, "customer_id", "left_semi"),
                churn_rate or 0.0,
            )
        )
    return reduce(DataFrame.unionByName, shortlists).select(*SHORTLIST_COLUMNS)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly spend each plan will lose to churn, to prioritize retention efforts."""
    score_log_df = read_table(spark, data_dir, "score_log")
    scores_df = reduce(
        DataFrame.unionByName,
        (get_actionable_scores(score_log_df, horizon) for horizon in HORIZONS),
    )
    return compute_spend_at_risk(
        aggregate_customer_risks(scores_df), read_panel(spark, data_dir)
    )


def publish_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prepared test rows to CSV with their logged and final predictions."""
    outputs = HorizonOutputs(
        spark, output_dir or unique_folder_path(spark, "published"), TWO_MONTHS
    )
    scores_df = get_actionable_scores(
        read_table(spark, data_dir, "score_log"), TWO_MONTHS
    )
    predictions_df = scores_df.select(
        *KEY_COLUMNS, predicted_class().alias("prediction")
    )
    with prepared(read_panel(spark, data_dir)) as (features_df, _):
        test_df = drop_other_horizon_labels(
            TWO_MONTHS.test_rows(features_df), TWO_MONTHS
        )
        outputs.write_predictions(
            with_final_prediction(test_df.join(predictions_df, list(KEY_COLUMNS)))
        )
    return outputs.read_predictions()
