"""Persistent counters updated by streaming micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.stores.append_table import AppendTable


class CounterTable:
    """Running totals of the ``counts`` columns per key. Keys with all-zero totals are dropped.

    Intended for low-cardinality keys such as dates, since each batch rewrites the whole table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key_schema: str, counts: Sequence[str]
    ) -> None:
        schema = ", ".join([key_schema, *(f"{name} bigint" for name in counts)])
        self._table = AppendTable(spark, folder, schema)
        self._keys = StructType.fromDDL(key_schema).names
        self._counts = counts

    def add(self, increments_df: DataFrame, token: str) -> None:
        """Add increments, which may be negative, at most once per ``token``."""
        totals_df = (
            increments_df.select(*self._keys, *self._counts)
            .unionByName(self.read())
            .groupBy(*self._keys)
            .agg(*(F.sum(name).alias(name) for name in self._counts))
            .filter(F.exists(F.array(*self._counts), lambda count: count != 0))
        )
        self._table.replace(totals_df, token)

    def has(self, token: str) -> bool:
        """Return whether the increments for ``token`` have been committed."""
        return self._table.has(token)

    def read(self) -> DataFrame:
        """Read the current counts."""
        return self._table.read()
