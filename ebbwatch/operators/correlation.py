"""Pairwise column correlations, each computed over the rows where both columns are non-null."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.sources.tables import create_local_df

# Ranks are approximated from this many quantiles per column, which avoids a global sort.
RANK_QUANTILES = 10_000

_MOMENTS = ("count", "sum_a", "sum_b", "squares_a", "squares_b", "products")
_EXTREMES = ("low_a", "low_b", "high_a", "high_b")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count``, exact ``correlation`` and approximate ``rank_correlation`` per pair.

    Both correlations are null if either column is constant over the pair's rows. One pass computes
    the quantiles, and a second sums the moments of every pair using matrix products.
    """
    names = sorted(columns)
    numeric_df = df.select(*(F.col(name).cast("double") for name in names))
    idx_a, idx_b = np.triu_indices(len(names), 1)
    pairs_df = create_local_df(
        df.sparkSession,
        (
            (pair, names[a], names[b])
            for pair, (a, b) in enumerate(zip(idx_a, idx_b, strict=True))
        ),
        "pair long, column_a string, column_b string",
    )
    grouped_moments = _compute_moments(numeric_df, idx_a, idx_b).groupBy(
        "pair", "of_ranks"
    )
    correlations_df = (
        grouped_moments.agg(F.sum("count").alias("count"), _pearson().alias("pearson"))
        .groupBy("pair")
        .agg(
            F.max("count").cast("bigint").alias("count"),
            F.max(F.when(~F.col("of_ranks"), F.col("pearson"))).alias("correlation"),
            F.max(F.when(F.col("of_ranks"), F.col("pearson"))).alias("by_rank"),
        )
    )
    return pairs_df.join(correlations_df, "pair", "left").select(
        "column_a",
        "column_b",
        F.coalesce("count", F.lit(0)).alias("pair_count"),
        "correlation",
        # Fall back to Pearson when all of a column's values lie between two adjacent quantiles.
        F.coalesce("by_rank", "correlation").alias("rank_correlation"),
    )


def _compute_moments(
    numeric_df: DataFrame, idx_a: np.ndarray, idx_b: np.ndarray
) -> DataFrame:
    """Compute moments, minima and maxima of the centred values and ranks, per batch and pair."""
    levels_str = str(np.linspace(0, 1, RANK_QUANTILES + 1).tolist())
    levels = F.split(F.lit(levels_str.strip("[]")), ", ").cast("array<double>")
    sketches = (
        F.percentile_approx(c, levels, RANK_QUANTILES).alias(c)
        for c in numeric_df.columns
    )
    quantiles = [
        np.array(edges or [0.0]) for edges in numeric_df.agg(*sketches).first()
    ]

    def compute_pair_stats(values: np.ndarray, valid: np.ndarray) -> list[np.ndarray]:
        filled = np.where(valid, values, 0)
        mask = valid.astype(float)
        sums = filled @ mask.T
        squares = filled**2 @ mask.T
        mins = np.array(
            [np.min(values, 1, where=valid & v, initial=np.inf) for v in valid]
        ).T
        maxs = np.array(
            [np.max(values, 1, where=valid & v, initial=-np.inf) for v in valid]
        ).T
        moments = mask @ mask.T, sums, sums.T, squares, squares.T, filled @ filled.T
        return [
            matrix[idx_a, idx_b] for matrix in (*moments, mins, mins.T, maxs, maxs.T)
        ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            centred = values - np.array([[np.median(edges)] for edges in quantiles])
            ranks = [
                edges.searchsorted(col, "left")
                + edges.searchsorted(col, "right")
                - len(edges)
                for edges, col in zip(quantiles, values, strict=True)
            ]
            for is_ranked, matrix in ((False, centred), (True, np.array(ranks, float))):
                stats = compute_pair_stats(matrix, ~np.isnan(values))
                columns = [
                    np.arange(len(idx_a)),
                    np.full(len(idx_a), is_ranked),
                    *stats,
                ]
                yield pa.record_batch(
                    columns, ["pair", "of_ranks", *_MOMENTS, *_EXTREMES]
                )

    stats_schema = ", ".join(f"{name} double" for name in (*_MOMENTS, *_EXTREMES))
    return numeric_df.mapInArrow(
        process_batches, f"pair long, of_ranks boolean, {stats_schema}"
    )


def _pearson() -> Column:
    count, sum_a, sum_b, squares_a, squares_b, products = map(F.sum, _MOMENTS)
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    denom = F.sqrt(count * squares_a - sum_a * sum_a) * F.sqrt(
        count * squares_b - sum_b * sum_b
    )
    pearson = F.try_divide(count * products - sum_a * sum_b, denom)
    return F.when(both_vary, pearson / F.greatest(F.abs(pearson), F.lit(1.0)))
