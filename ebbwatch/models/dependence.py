"""Partial dependence: a model's mean prediction with one feature fixed to a value in every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import integer_divide
from ebbwatch.models.stored_trees import StoredTrees
from ebbwatch.operators.ranking import with_running_totals
from ebbwatch.sources.tables import create_local_df


def exact_quantiles(df: DataFrame, features: Sequence[str], num_bins: int) -> DataFrame:
    """Return each feature's exact ``point_no / num_bins`` quantiles as ``feature_value``.

    ``point_no`` runs from 1 to ``num_bins - 1``. Nulls are ignored and ranks are rounded up. Only
    distinct values are sorted, and the sort is distributed.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in features))
    non_null_counts = numeric_df.agg(*map(F.count, features)).first()
    values_df = numeric_df.unpivot(
        [], list(features), "feature", "feature_value"
    ).dropna()
    counts_df = values_df.groupBy("feature", "feature_value").count()
    ranked_df = with_running_totals(
        counts_df, ["feature"], ["feature_value"], ["count"]
    )
    totals = F.map_from_arrays(
        F.lit(list(features)), F.lit(list(non_null_counts)).cast("array<bigint>")
    )
    rank = integer_divide(
        F.col("point_no") * totals[F.col("feature")] + num_bins - 1, F.lit(num_bins)
    )
    return (
        ranked_df.withColumn("point_no", F.explode(F.lit(list(range(1, num_bins)))))
        .filter(
            rank.between(
                F.col("running_count") - F.col("count") + 1, F.col("running_count")
            )
        )
        .select("feature", "point_no", "feature_value")
    )


def compute_partial_dependence(
    trees: StoredTrees, df: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Return the ``mean_probability`` of ``df`` with each feature in turn fixed at each quantile.

    All grid points are scored in one pass, and only partial aggregates are shuffled.
    """
    quantiles_df = exact_quantiles(df, features, num_bins)
    points = quantiles_df.collect()
    grid = sorted({(point.feature, point.feature_value) for point in points})
    grid_array = F.array(*(F.struct(F.lit(name), F.lit(value)) for name, value in grid))
    grid_point = F.inline(
        grid_array.cast("array<struct<_feature: string, _value: double>>")
    )
    expanded_df = df.select(*features, grid_point).withColumns(
        {
            name: F.when(F.col("_feature") == name, F.col("_value")).otherwise(
                F.col(name)
            )
            for name in features
        }
    )
    means_df = (
        expanded_df.select("_feature", "_value", trees.probability(expanded_df))
        .toDF("feature", "feature_value", "probability")
        .groupBy("feature", "feature_value")
        .agg(F.avg("probability").alias("mean_probability"))
    )
    points_df = create_local_df(df.sparkSession, points, quantiles_df.schema)
    joined_df = points_df.join(means_df, ["feature", "feature_value"])
    return joined_df.select(*points_df.columns, "mean_probability")
