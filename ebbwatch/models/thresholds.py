"""Exact equal-frequency bin thresholds for numeric columns, from a few scans that aggregate counts.

Each column is summarised as value ranges (spans) with row counts. Every scan subdivides the spans
that may contain a threshold, until each of those holds one value. This module is pickled by value.
"""

import itertools
import math
import pickle
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ebbwatch.session import UNLIMITED_ARROW_BATCH_SETTINGS, overriding

MIN_BUCKETS = 64
SORT_BATCH_MULTIPLIER = 16
MAX_FAN_IN = 16
_SIGN_BIT = np.uint64(1 << 63)


class Spans(NamedTuple):
    """Disjoint value ranges of one column in ascending order, each with its row count."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray

    def take(self, indexer: np.ndarray) -> "Spans":
        """Select spans by boolean mask or integer indices."""
        return Spans(*(values[indexer] for values in self))


class RadixHistogram(NamedTuple):
    """A histogram whose buckets hold values with sort keys differing only in the low ``bits``."""

    spans: Spans
    bits: int


def compute_bin_thresholds(
    numeric_df: DataFrame, max_bins: int, num_buckets: int
) -> dict[str, list[float]]:
    """Compute the thresholds that divide each column's finite values into at most ``max_bins``.

    Each scan collects about ``num_buckets`` counts per column. Fewer buckets give the same result
    but take more scans.
    """
    full_range = Spans(
        *np.array([[-sys.float_info.max], [sys.float_info.max]]), np.zeros(1, int)
    )
    pending = dict.fromkeys(numeric_df.columns, full_range)
    resolved = dict.fromkeys(pending, full_range.take([]))
    cuts = {}
    while pending:
        for name, refined in _compute_histograms(
            numeric_df, pending, num_buckets
        ).items():
            spans = Spans(
                *map(np.concatenate, zip(resolved[name], refined, strict=True))
            )
            spans = spans.take(np.argsort(spans.low))
            cuts[name], is_pending = _find_equal_frequency_cuts(spans, max_bins)
            resolved[name], pending[name] = spans.take(~is_pending), spans.take(
                is_pending
            )
        pending = {name: spans for name, spans in pending.items() if len(spans.low)}
    return cuts


def _find_equal_frequency_cuts(
    spans: Spans, max_bins: int
) -> tuple[list[float], np.ndarray]:
    """Choose cut points greedily, giving each bin an equal share of the remaining rows.

    Also returns a mask of the multi-value spans that could still shift a cut. If there are none,
    the cuts are exact.
    """
    is_multi_value = spans.low < spans.high
    num_spans = len(spans.low)
    if num_spans <= max_bins:
        return spans.low[1:].tolist(), is_multi_value
    # Every later bin needs at least one distinct value, so the highest spans can always affect cuts.
    affects_cut = np.arange(num_spans) >= num_spans - max_bins
    cum_rows = np.cumulative_sum(spans.rows, include_initial=True)
    starts = [0]
    min_rows_below = 0
    for bins_left in range(max_bins, 1, -1):
        target = (
            cum_rows[starts[-1]] + (cum_rows[-1] - cum_rows[starts[-1]]) / bins_left
        )
        starts.append(min(np.searchsorted(cum_rows, target), num_spans - bins_left + 1))
        # Refinement may lower earlier cuts within their spans, which would lower this one too.
        min_target = min_rows_below + (cum_rows[-1] - min_rows_below) / bins_left
        min_start = min(np.searchsorted(cum_rows, min_target), starts[-1])
        affects_cut[min_start - 1 : starts[-1]] = True
        min_rows_below = (
            min(min_target, cum_rows[min_start])
            if is_multi_value[min_start - 1]
            else cum_rows[min_start]
        )
    return spans.low[starts[1:]].tolist(), affects_cut & is_multi_value


def _compute_histograms(
    numeric_df: DataFrame, spans_by_col: dict[str, Spans], num_buckets: int
) -> dict[str, Spans]:
    """Subdivide each column's spans into about ``num_buckets`` buckets in a single scan."""
    spans = list(spans_by_col.values())
    empty_hists = [RadixHistogram(col_spans.take([]), 0) for col_spans in spans]

    def merge(
        left: list[RadixHistogram], right: Iterable[RadixHistogram]
    ) -> list[RadixHistogram]:
        return [
            _merge_histograms(*column, num_buckets)
            for column in zip(left, right, spans, strict=True)
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hists = empty_hists
        for batch_group in itertools.batched(batches, SORT_BATCH_MULTIPLIER):
            hists = merge(
                hists,
                map(
                    _count_values_in_spans,
                    pa.Table.from_batches(batch_group).columns,
                    spans,
                ),
            )
        yield pa.record_batch(
            {"found": [pickle.dumps([(*hist.spans, hist.bits) for hist in hists])]}
        )

    def deserialise(row: tuple[bytes]) -> list[RadixHistogram]:
        return [
            RadixHistogram(Spans(*arrays), bits)
            for *arrays, bits in pickle.loads(row[0])
        ]

    with overriding(numeric_df.sparkSession, UNLIMITED_ARROW_BATCH_SETTINGS):
        partials_rdd = (
            numeric_df.select(*spans_by_col)
            .mapInArrow(count_partition, "found binary")
            .rdd
        )
    depth = math.ceil(math.log(max(2, partials_rdd.getNumPartitions()), MAX_FAN_IN))
    merged_hists = partials_rdd.map(deserialise).treeAggregate(
        empty_hists, merge, merge, depth
    )
    return {
        name: hist.spans for name, hist in zip(spans_by_col, merged_hists, strict=True)
    }


def _count_values_in_spans(column: pa.ChunkedArray, spans: Spans) -> RadixHistogram:
    """Build a histogram with one bucket per distinct value that falls within ``spans``."""
    sorted_values = np.sort(column.to_numpy() + 0.0)
    bounds = np.searchsorted(sorted_values, spans.low), np.searchsorted(
        sorted_values, spans.high, "right"
    )
    values = np.concatenate(
        [sorted_values[start:end] for start, end in zip(*bounds, strict=True)]
    )
    starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return RadixHistogram(
        Spans(values[starts], values[starts], np.diff(starts, append=len(values))), 0
    )


def _merge_histograms(
    left: RadixHistogram, right: RadixHistogram, parent_spans: Spans, num_buckets: int
) -> RadixHistogram:
    """Merge two histograms at the finest resolution with about ``num_buckets`` non-empty buckets.

    No bucket crosses a boundary of ``parent_spans``.
    """
    combined = Spans(*map(np.concatenate, zip(left.spans, right.spans, strict=True)))
    if not len(combined.low):
        return left
    low, high, counts = combined.take(np.argsort(combined.low, kind="stable"))
    keys = _to_sortable_keys(low)
    bits = max(left.bits, right.bits)
    key_diffs = keys[1:] ^ keys[:-1]
    max_buckets = max(num_buckets, MIN_BUCKETS * len(parent_spans.low))
    if np.count_nonzero(key_diffs >> bits) >= max_buckets:
        bits = int(np.partition(key_diffs, -max_buckets)[-max_buckets]).bit_length()
    is_boundary = np.concatenate([[True], key_diffs >> bits > 0, [True]])
    is_boundary[np.searchsorted(low, parent_spans.low)] = True
    starts = np.flatnonzero(is_boundary[:-1])
    spans = Spans(
        low[starts], np.maximum.reduceat(high, starts), np.add.reduceat(counts, starts)
    )
    return RadixHistogram(spans, bits)


def _to_sortable_keys(values: np.ndarray) -> np.ndarray:
    """Map doubles to order-preserving uint64 keys, so spans of any magnitude subdivide exactly."""
    bits = values.view(np.uint64)
    return np.where(values < 0, ~bits, bits | _SIGN_BIT)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
