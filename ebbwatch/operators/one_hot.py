"""Sparse one-hot encoding. The vocabulary stays in a DataFrame, so it can be of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.encode import MAX_ORDINAL_VALUES
from ebbwatch.operators.ranking import POSITION_COL, with_position
from ebbwatch.operators.skew import fits_broadcast, salted_left_join
from ebbwatch.sources.workspace import checkpoint


def fit_one_hot_positions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a vector ``position`` to each value of columns with too many values for ordinal codes.

    Positions start at 0 and follow the order of ``columns``, then code-point order within a column.
    """
    values_df = checkpoint(
        rows.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    )
    cardinalities = dict(values_df.groupBy("column_name").count().collect())
    one_hot_cols = [
        name for name in columns if cardinalities.get(name, 0) > MAX_ORDINAL_VALUES
    ]
    column_order = F.array_position(F.lit(list(columns)), F.col("column_name"))
    vocabulary_df = values_df.filter(F.col("column_name").isin(one_hot_cols))
    return with_position(vocabulary_df, [], [column_order, "value"]).select(
        "column_name", "value", F.col(POSITION_COL).cast("int").alias("position")
    )


def encode_one_hot_positions(
    rows: DataFrame, key: str, positions: DataFrame
) -> DataFrame:
    """Return the ``vector_size`` and sorted non-zero positions for each unique ``key``.

    Nulls and out-of-vocabulary values set no position.
    """
    vector_size, columns = positions.agg(
        F.count("*"), F.collect_set("column_name")
    ).first()
    lookup_fn = (
        _lookup_without_shuffle if fits_broadcast(positions) else _lookup_with_shuffle
    )
    return lookup_fn(rows, key, positions, sorted(columns)).select(
        key,
        F.lit(vector_size).alias("vector_size"),
        F.sort_array("found").cast("array<int>").alias("hot_positions"),
    )


def _lookup_without_shuffle(
    rows: DataFrame, key: str, positions: DataFrame, columns: list[str]
) -> DataFrame:
    for name in columns:
        lookup_df = positions.filter(F.col("column_name") == name).select(
            F.col("value").alias(name), F.col("position").alias(f"_position_{name}")
        )
        rows = rows.join(F.broadcast(lookup_df), name, "left")
    matched_positions = F.array_compact(
        F.array(*(f"_position_{name}" for name in columns))
    )
    return rows.select(key, matched_positions.alias("found"))


def _lookup_with_shuffle(
    rows: DataFrame, key: str, positions: DataFrame, columns: list[str]
) -> DataFrame:
    unpivoted_df = rows.unpivot(key, columns, "column_name", "value")
    joined_df = salted_left_join(
        unpivoted_df, positions, ["value", "column_name"], spread_by=key
    )
    return joined_df.groupBy(key).agg(F.collect_list("position").alias("found"))
