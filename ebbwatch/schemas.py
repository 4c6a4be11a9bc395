"""Input table schemas and schema validation."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a table's column names or types do not match what a job requires."""


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


KEY_COLUMNS = ("customer_id", "date")
UNKNOWN_PLAN = "Unknown"

_MONTHLY_TYPES = {
    "customer_id": StringType(),
    "date": DateType(),
    "transaction_amount": DoubleType(),
    "plan_type": StringType(),
    "churn": IntegerType(),
}

MONTHLY_SCHEMA = _schema(**_MONTHLY_TYPES)

# Temporary columns, derived features, labels and model outputs.
_RESERVED_NAME_PATTERN = re.compile(
    r"_.*|quarter|month|transaction_\d+m_avg|plan_type_mode|plan_\d+(_\w+)?_months|churn_\d+m"
    r"|fold|last_update_id|probability|prediction|final_prediction",
    re.IGNORECASE,
)

TABLE_SCHEMAS = {
    "customer_months": _schema(row_id=LongType(), **_MONTHLY_TYPES),
    "customer_profiles": _schema(customer_id=StringType()),
    "export_lines": _schema(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "month_updates": _schema(
        update_id=LongType(),
        **_MONTHLY_TYPES,
        is_deleted=BooleanType(),
        changed_at=TimestampNTZType(),
        arrived_at=TimestampNTZType(),
    ),
    "retention_contacts": _schema(
        contact_id=LongType(),
        customer_id=StringType(),
        contact_date=DateType(),
        is_held_out=BooleanType(),
    ),
    "score_log": _schema(
        score_id=LongType(),
        horizon=IntegerType(),
        customer_id=StringType(),
        date=DateType(),
        probability=DoubleType(),
    ),
    "tree_nodes": _schema(
        horizon=IntegerType(),
        tree_no=IntegerType(),
        node_no=IntegerType(),
        feature=StringType(),
        threshold=DoubleType(),
        missing_left=BooleanType(),
        weight=DoubleType(),
    ),
}


def require_columns(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate the expected column names and types and return ``df``. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df


def sanitize_column_names(df: DataFrame, reserved: Collection[str] = ()) -> DataFrame:
    """Sanitize the column names of a table that may have arbitrary extra columns.

    Dots and backticks, which Spark parses as syntax, are replaced with underscores. Names that the
    jobs generate or that appear in ``reserved`` are rejected, since their values would be lost.
    """
    names = [re.sub(r"[.`]", "_", name) for name in df.columns]
    if conflicts := [
        name
        for name in names
        if _RESERVED_NAME_PATTERN.fullmatch(name) or name.lower() in reserved
    ]:
        raise SchemaError(
            f"rename the columns {conflicts}: the jobs use these names themselves"
        )
    return df.toDF(*names)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in exclude
    ]
