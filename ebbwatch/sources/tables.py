"""Helpers for reading and writing Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.schemas import TABLE_SCHEMAS, require_columns


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return require_columns(df, TABLE_SCHEMAS.get(name, StructType()))


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(folder, mode="overwrite")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return stored_df.select(*df.columns) if partition_by else stored_df


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side records, such as model coefficients.

    Converting through Arrow produces a local relation, which Spark reads without Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
