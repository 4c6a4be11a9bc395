"""Categorical encoding of string columns, with vocabularies that are saved for later scoring."""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.schemas import SchemaError, text_columns
from ebbwatch.sources import files
from ebbwatch.sources.tables import create_local_df
from ebbwatch.sources.workspace import persisted

logger = logging.getLogger(__name__)

MAX_ORDINAL_VALUES = 4
# Vocabularies are shipped to every task with the model, so check their size before collecting.
MAX_VOCABULARY_BYTES = 32 * 1024 * 1024
NO_CODE = -1


def vocabulary(df: DataFrame, column: str, max_values: int) -> list[str] | None:
    """Return the distinct non-null values in code-point order, or None if over ``max_values``."""
    values = df.select(column).dropna().distinct().orderBy(column).take(max_values + 1)
    return [value for (value,) in values] if len(values) <= max_values else None


def collect_vocabularies(
    df: DataFrame, columns: Sequence[str], max_bytes: int = MAX_VOCABULARY_BYTES
) -> dict[str, list[str]]:
    """Collect each column's distinct non-null values in code-point order, using a single scan.

    Vocabularies are never truncated. Raises ``SchemaError`` naming any column whose values exceed
    ``max_bytes``.
    """
    vocabularies = {name: [] for name in columns}
    if not columns:
        return vocabularies
    with persisted(
        df.unpivot([], list(columns), "name", "value").dropna().distinct()
    ) as values_df:
        sizes = (
            values_df.groupBy("name").agg(F.sum(F.octet_length("value") + 16)).collect()
        )
        if oversized := sorted(name for name, size in sizes if size > max_bytes):
            raise SchemaError(
                f"the values of {oversized} exceed {max_bytes} bytes; is it free text?"
            )
        for name, value in sorted(values_df.collect()):
            vocabularies[name].append(value)
    return vocabularies


def make_column_suffix(code: int, value: str) -> str:
    """Build a readable column name suffix; ``code`` prevents collisions between similar values."""
    words = re.findall(r"[a-z0-9]+", value.lower())
    return "_".join([str(code), *words])


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array from one JSON literal, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


@dataclass(frozen=True)
class CategoryCodes:
    """Fitted vocabularies for a table's string columns.

    ``ordinal`` columns are encoded as the value's vocabulary index, or -1 for nulls and unseen
    values. A vocabulary of None marks a high-cardinality column, whose code is always null.
    ``one_hot`` columns represent one 0/1 feature per value. Models consume them as strings, which
    costs one lookup per row regardless of cardinality; ``expand`` creates the indicator columns.
    """

    ordinal: Mapping[str, list[str] | None] = field(default_factory=dict)
    one_hot: Mapping[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_bytes: int = MAX_VOCABULARY_BYTES,
    ) -> "CategoryCodes":
        """Fit ordinal codes for columns with under five distinct values, one-hot for the rest."""
        ordinal, one_hot = {}, {}
        for name, values in collect_vocabularies(df, columns, max_bytes).items():
            (ordinal if len(values) <= MAX_ORDINAL_VALUES else one_hot)[name] = values
        return cls(ordinal, one_hot)

    def __or__(self, other: "CategoryCodes") -> "CategoryCodes":
        return CategoryCodes(
            {**self.ordinal, **other.ordinal}, {**self.one_hot, **other.one_hot}
        )

    def code(self, column: str) -> Column:
        """Return a string column's ordinal code, or null if it has no ordinal vocabulary."""
        values = self.ordinal.get(column)
        if values is None:
            return F.lit(None).cast("int")
        matches = (
            F.when(F.col(column) == value, code) for code, value in enumerate(values)
        )
        return F.coalesce(*matches, F.lit(NO_CODE))

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode the ordinal columns that are still strings, leaving other columns unchanged."""
        ordinal_cols = [name for name in text_columns(df) if name in self.ordinal]
        return df.withColumns({name: self.code(name) for name in ordinal_cols})

    def expand(self, df: DataFrame) -> DataFrame:
        """Replace each one-hot column with a named 0/1 indicator column per value."""
        one_hot_cols = [name for name in df.columns if name in self.one_hot]
        positions = {
            name: F.array_position(
                string_array_literal(self.one_hot[name]), F.col(name)
            )
            for name in one_hot_cols
        }
        indicator_exprs = (
            f"CAST(`{name}` <=> {code + 1} AS INT) AS `{name}_{make_column_suffix(code, value)}`"
            for name in one_hot_cols
            for code, value in enumerate(self.one_hot[name])
        )
        return (
            df.withColumns(positions)
            .selectExpr("*", *indicator_exprs)
            .drop(*one_hot_cols)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabularies as one JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryCodes":
        """Read vocabularies written by ``save``."""
        return cls(**files.read_json(spark, path))


def fit_ordinal_codes(df: DataFrame, columns: Sequence[str]) -> CategoryCodes:
    """Fit ordinal codes for the columns that have fewer than five distinct values."""
    if not columns:
        return CategoryCodes()
    # Use an approximate count to skip free-text columns before the exact distinct shuffles them.
    approx_counts = df.agg(
        *(F.approx_count_distinct(name, 0.1) for name in columns)
    ).first()
    return CategoryCodes(
        {
            name: vocabulary(df, name, MAX_ORDINAL_VALUES)
            for name, approx_count in zip(columns, approx_counts, strict=True)
            if approx_count <= 4 * MAX_ORDINAL_VALUES
        }
    )


def fit_plan_ordinal_codes(imputed_df: DataFrame) -> CategoryCodes:
    """Fit ordinal codes for the imputed ``plan_type`` column."""
    plans = vocabulary(imputed_df, "plan_type", MAX_ORDINAL_VALUES)
    if plans is None:
        logger.warning(
            "five or more plans get no codes; only named plans keep their features"
        )
    return CategoryCodes({"plan_type": plans})


def fit_plan_one_hot_codes(imputed_df: DataFrame) -> CategoryCodes:
    """Fit one-hot codes for the imputed ``plan_type`` and its mode, for any number of plans."""
    plans = collect_vocabularies(imputed_df, ["plan_type"])["plan_type"]
    return CategoryCodes(one_hot={"plan_type": plans, "plan_type_mode": plans})


def profile_text_cardinality(
    df: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Report each string column's exact distinct and null counts, and if ordinal codes apply."""
    columns = text_columns(df)
    # Placeholder rows keep every column in the report when the table is empty.
    zero_counts_df = create_local_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count bigint",
    )
    value_counts_df = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts_df, allowMissingColumns=True)
    )
    null_count = F.when(F.col("value").isNull(), F.col("count")).otherwise(0)
    is_low_cardinality = F.col("distinct_count") <= MAX_ORDINAL_VALUES
    return (
        value_counts_df.groupBy("column_name")
        .agg(
            F.count("value").alias("distinct_count"),
            F.sum(null_count).alias("null_count"),
        )
        .withColumn(
            "is_encodable", is_low_cardinality & ~F.col("column_name").isin(*keys)
        )
    )
