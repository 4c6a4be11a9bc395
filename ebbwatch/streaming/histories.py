"""Customer histories in Spark's state store, in small groups so a batch reads only those it needs.

One Python call costs as much as processing a thousand rows, so customers are grouped by id hash to
share a call. Each group's changes are emitted as a single Arrow payload, because pandas would box
every value. This module is pickled by value.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, StructType

DEFAULT_GROUPS = 2**16
BYTES_PER_ROW = 2_048
ROWS_PER_BATCH = 10_000


def to_history_stream(
    stream_df: DataFrame,
    history_key: Column,
    version: Column,
    keep: int | None = None,
    groups: int = DEFAULT_GROUPS,
) -> DataFrame:
    """Convert a stream of rows into a stream of the full histories of the changed customers.

    A history has one row per integer ``history_key``: the one with the highest ``version``,
    regardless of arrival order. If ``keep`` is set, only that many of the highest keys are retained.
    The ``was_current`` and ``is_current`` flags mark whether a row is current before and after the
    batch. State never expires. The number of ``groups`` does not affect results, but must not
    change when a stream is resumed.
    """
    fields = stream_df.drop("customer_id").schema.fields
    entries_df = stream_df.select(
        F.pmod(F.xxhash64("customer_id"), F.lit(groups)).alias("group"),
        "customer_id",
        history_key.cast("long").alias("place"),
        version.cast("long").alias("version"),
        *(_pack_column(field).alias(f"value_{i}") for i, field in enumerate(fields)),
        *(
            F.isnotnull(field.name).alias(f"has_{i}")
            for i, field in enumerate(fields)
            if _needs_null_flag(field)
        ),
    )
    entry_schema = entries_df.schema.toNullable()
    state_schema = to_arrow_schema(StructType(entry_schema.fields[1:]))
    output_schema = entries_df.drop("group", "place", "version").schema.toNullable()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Drop superseded versions before the shuffle to limit skew from any one customer."""
        for batch in batches:
            yield batch.take(_latest_version_indices(pa.table(batch)))

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        after = before = (
            _deserialize_table(*state.get)
            if state.exists
            else state_schema.empty_table()
        )
        source_indices = np.arange(len(before))
        for batch in batches:
            incoming = pa.table(
                [batch[name].to_numpy() for name in state_schema.names],
                schema=state_schema,
            )
            after = pa.concat_tables([after, incoming])
            latest_indices = _latest_version_indices(after, keep)
            after = after.take(latest_indices)
            source_indices = np.append(source_indices, np.full(len(batch), -1))[
                latest_indices
            ]
        if (source_indices < 0).any():
            state_bytes = _serialize_table(after)
            state.update((state_bytes,))
            payload = _serialize_table(
                _changed_histories(before, after, source_indices), compression=None
            )
            yield _pad_payload(payload, len(payload) + len(state_bytes))

    changed_df = (
        entries_df.mapInArrow(deduplicate_batches, entry_schema)
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            "parcel binary",
            "entries binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .where(F.col("parcel").isNotNull())
        .mapInArrow(
            _deserialize_batches,
            f"{output_schema.toDDL()}, was_current boolean, is_current boolean",
        )
    )
    value_cols = (
        _unpack_column(field, i).alias(field.name) for i, field in enumerate(fields)
    )
    return changed_df.select("customer_id", *value_cols, "was_current", "is_current")


def select_history_snapshot(
    histories_df: DataFrame, flag_col: str = "is_current"
) -> DataFrame:
    """Return the histories after the batch, or before it if ``flag_col`` is ``was_current``."""
    return histories_df.where(flag_col).drop("was_current", "is_current")


def _needs_null_flag(field: StructField) -> bool:
    """Return whether nulls need a separate flag, since pandas coerces nullable numbers to float."""
    return field.dataType.simpleString() in (
        "boolean",
        "date",
        "int",
        "bigint",
        "double",
    )


def _pack_column(field: StructField) -> Column:
    """Encode the column as a non-null number or boolean, or as a string."""
    value = F.col(field.name)
    type_name = field.dataType.simpleString()
    if type_name == "date":
        return F.coalesce(F.unix_date(value), F.lit(0))
    if _needs_null_flag(field):
        return F.coalesce(value, F.lit(0).cast(type_name))
    return value if type_name == "string" else F.to_json(F.struct(value))


def _unpack_column(field: StructField, index: int) -> Column:
    value = F.col(f"value_{index}")
    type_name = field.dataType.simpleString()
    if not _needs_null_flag(field):
        return (
            value
            if type_name == "string"
            else F.from_json(value, StructType([field]))[field.name]
        )
    if type_name == "date":
        value = F.date_from_unix_date(value)
    if type_name == "double":
        value = F.coalesce(value, F.lit(np.nan))
    return F.when(F.col(f"has_{index}"), value)


def _latest_version_indices(entries: pa.Table, keep: int | None = None) -> np.ndarray:
    """Return the index of the latest version per customer and history key, the first on ties."""
    customer_ids = entries["customer_id"].combine_chunks()
    customer_codes = customer_ids.dictionary_encode(
        null_encoding="encode"
    ).indices.to_numpy()
    history_keys = entries["place"].to_numpy()
    order = np.lexsort((~entries["version"].to_numpy(), ~history_keys, customer_codes))
    is_customer_start = np.diff(customer_codes[order], prepend=-1) != 0
    latest_indices = order[
        is_customer_start | (np.diff(history_keys[order], prepend=0) != 0)
    ]
    if keep is None:
        return latest_indices
    sorted_codes = customer_codes[latest_indices]
    return latest_indices[
        np.arange(len(sorted_codes)) - np.searchsorted(sorted_codes, sorted_codes)
        < keep
    ]


def _changed_histories(
    before: pa.Table, after: pa.Table, source_indices: np.ndarray
) -> pa.Table:
    """Return the previous and current entries of each customer that has a new entry.

    ``source_indices`` maps each row of ``after`` to its index in ``before``, or -1 if it is new.
    """
    is_existing = source_indices >= 0
    is_dropped = np.ones(len(before), bool)
    is_dropped[source_indices[is_existing]] = False
    combined = pa.concat_tables([after, before.filter(is_dropped)]).drop_columns(
        ["place", "version"]
    )
    was_current = np.append(is_existing, is_dropped[is_dropped])
    combined = combined.append_column("was_current", pa.array(was_current))
    combined = combined.append_column(
        "is_current", pa.array(np.arange(len(combined)) < len(after))
    )
    return combined.filter(
        pc.is_in(combined["customer_id"], after["customer_id"].filter(~is_existing))
    )


def _pad_payload(payload: bytes, num_bytes: int) -> pd.DataFrame:
    """Return the payload followed by null rows in proportion to ``num_bytes``.

    The padding is needed because Spark limits its buffers by row count only, not by size.
    """
    return pd.DataFrame({"parcel": [payload, *[None] * (num_bytes // BYTES_PER_ROW)]})


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize batches of Arrow payloads into batches of rows."""
    for batch in filter(len, batches):
        table = pa.concat_tables(
            _deserialize_table(payload.as_py()) for payload in batch["parcel"]
        )
        yield from table.combine_chunks().to_batches(ROWS_PER_BATCH)


def _serialize_table(table: pa.Table, compression: str | None = "zstd") -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
