"""Exact ranks and running totals for groups too large for a single window partition.

Rows are range-partitioned into sorted blocks. The cross-block window processes only one summary
row per block and group, and each block is then offset by the totals of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import integer_divide
from ebbwatch.operators.skew import fits_broadcast
from ebbwatch.sources.workspace import checkpoint

BLOCK_COL = "_block"
SEQUENCE_COL = "_sequence"
POSITION_COL = "_position"
GROUP_SIZE_COL = "_group_size"


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into sorted blocks of similar size.

    ``BLOCK_COL`` holds the partition id and ``SEQUENCE_COL`` is consecutive within each block.
    Range boundaries differ between evaluations, so the result is checkpointed: every later pass
    and every retried task sees the same blocks. Rows that tie on ``order_by`` share a block.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {
        BLOCK_COL: F.spark_partition_id(),
        SEQUENCE_COL: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(index_cols))


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based position in its group (``POSITION_COL``) and ``GROUP_SIZE_COL``.

    The group columns must not be null.
    """
    blocks = sort_into_blocks(df, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("_size").over(group_window.orderBy(BLOCK_COL)) - F.col("_size")
    offsets = checkpoint(
        blocks.groupBy(BLOCK_COL, *group_cols)
        .agg(F.count("*").alias("_size"), F.min(SEQUENCE_COL).alias("_first"))
        .select(
            BLOCK_COL,
            *group_cols,
            (rows_before - F.col("_first")).alias("_offset"),
            F.sum("_size").over(group_window).alias(GROUP_SIZE_COL),
        )
    )
    if fits_broadcast(offsets):
        offsets = F.broadcast(offsets)
    position = (F.col(SEQUENCE_COL) + F.col("_offset")).alias(POSITION_COL)
    return blocks.join(offsets, [BLOCK_COL, *group_cols]).select(
        *df.columns, position, GROUP_SIZE_COL
    )


def with_tile(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    tiles: int,
    name: str,
) -> DataFrame:
    """Add a 0-based ``ntile``: split each sorted group into ``tiles`` buckets, larger first."""
    position = F.col(POSITION_COL)
    group_size = F.col(GROUP_SIZE_COL)
    base_size = integer_divide(group_size, F.lit(tiles))
    num_large_tiles = group_size % tiles
    tile = F.when(
        position < num_large_tiles * (base_size + 1),
        integer_divide(position, base_size + 1),
    ).otherwise(integer_divide(position - num_large_tiles, base_size))
    return with_position(df, group_cols, order_by).select(
        *df.columns, tile.cast("int").alias(name)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_NAME`` for each count column: its inclusive cumulative sum within the group."""
    blocks = sort_into_blocks(df, [*group_cols, *order_by])
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.groupBy(BLOCK_COL, *group_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = offsets.select(
        BLOCK_COL,
        *group_cols,
        F.struct(
            *(
                F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0)).alias(name)
                for name in count_cols
            )
        ).alias("_carried"),
    )
    within_block = (
        Window.partitionBy(BLOCK_COL, *group_cols)
        .orderBy(SEQUENCE_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.join(offsets, [BLOCK_COL, *group_cols]).select(
        *df.columns,
        *(
            (F.col("_carried")[name] + F.sum(name).over(within_block)).alias(
                f"running_{name}"
            )
            for name in count_cols
        ),
    )
