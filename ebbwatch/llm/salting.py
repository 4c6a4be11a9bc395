"""Join group aggregates back to their rows on skewed keys, where one may hold a third of the rows.

A window function would send the whole group to one task. Instead, groups are aggregated map-side
and joined back on a salted key. Adaptive query execution splits any partition that is still skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 32


def salt_bitmask(salt_source_col: str) -> Column:
    """Return the aggregate ``salts``, a bitmask of the salt values used by the group's rows."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1), _salt(salt_source_col))
    ).alias("salts")


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, salt_source_col: str
) -> DataFrame:
    """Inner-join ``df`` to ``groups``, replicating each group once per salt in ``salt_bitmask``."""
    all_salts = F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("salts", salt) == 1)
    replicated = groups.withColumn("salt", F.explode(used_salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_source_col))
        .join(replicated, [key, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_source_col: str,
    *aggregates: Column,
    having: Column | None = None
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only the groups that satisfy ``having``.

    ``df`` is read twice, so it should be cheap to compute or checkpointed.
    """
    groups = df.groupBy(key).agg(*aggregates, salt_bitmask(salt_source_col))
    return salted_join(
        df, groups if having is None else groups.filter(having), key, salt_source_col
    )


def _salt(salt_source_col: str) -> Column:
    return F.pmod(F.hash(salt_source_col), F.lit(NUM_SALTS))
