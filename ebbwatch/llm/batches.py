"""Helpers for running NumPy kernels over DataFrames in batches that fit in worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.llm.arrays import run_offsets, slices

# Kernels need tens of bytes of working memory per byte of input text.
SLICE_BYTES = 2 * 1024 * 1024
GROUP_BATCH_BYTES = 4 * 1024 * 1024

Columns = Sequence[np.ndarray | pa.Array | list]
Kernel = Callable[[pa.RecordBatch], Iterable[Columns]]


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID."""
    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts_df.where(F.col("doc_id").isNotNull())


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy() for name in names]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` each, without splitting individual texts."""
    return slices(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            if len(columns[0]):
                yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each record batch."""
    return map_partitions(rows, lambda batches: _apply_kernel(kernel, batches), schema)


def map_texts(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to batches bounded by the byte size of their ``text`` column."""

    def apply_to_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        return _apply_kernel(
            kernel, (batch[chunk] for chunk in iter_text_slices(batch["text"]))
        )

    return map_batches(rows, apply_to_slices, schema)


def map_groups(
    rows: DataFrame, sort_cols: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to sorted batches of complete groups, keyed by the first of ``sort_cols``.

    Unlike ``applyInArrow``, this processes thousands of small groups per call. The key must be an
    integer, and the caller must ensure that no group is large.
    """
    key = sort_cols[0]
    sorted_df = rows.repartition(key).sortWithinPartitions(*sort_cols)
    return map_partitions(
        sorted_df,
        lambda batches: _apply_kernel(kernel, _rebatch_by_group(batches, key)),
        schema,
    )


def score_texts(
    score_fn: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Return a double column computed by applying ``score_fn`` to bounded slices of ``text``."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        result = np.empty(len(texts))
        for chunk in iter_text_slices(texts):
            result[chunk] = score_fn(texts[chunk])
        return pa.array(result)

    return scores(text)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def _apply_kernel(
    kernel: Kernel, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        yield from kernel(batch)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by ``key`` so that no group spans two batches."""
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        group_starts = run_offsets(batch[key].to_numpy())[:-1]
        for group_slice in slices(
            np.diff(group_starts), GROUP_BATCH_BYTES * len(batch) // batch.nbytes
        ):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending = [batch[group_starts[-1] :]]
    yield from pending
