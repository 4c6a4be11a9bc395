"""Tests for customer histories that share a grouping key in the state store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ebbwatch.schemas import TABLE_SCHEMAS
from ebbwatch.sources.tables import create_local_df
from ebbwatch.streaming.histories import BYTES_PER_ROW, _pad_payload, to_history_stream
from ebbwatch.streaming.job import MIN_GROUPS, ROWS_PER_GROUP, read_table_stream
from ebbwatch.streaming.months import MatureLabels
from tests.odd_tables import month


def test_many_customers_share_few_state_rows(spark, tmp_path):
    records = [
        (offset, f"c{n}", month(offset), 1.0, "Core", 0)
        for n in range(3_000)
        for offset in range(3)
    ]
    df = create_local_df(spark, records, TABLE_SCHEMAS["customer_months"])
    input_dir = f"{tmp_path}/inbox"
    df.write.parquet(input_dir)
    job = MatureLabels(spark, f"{tmp_path}/job")
    job.size_for(df)
    query = job.start(read_table_stream(spark, input_dir, "customer_months"))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == MIN_GROUPS
    assert job.result().count() == 3_000


def test_group_count_scales_with_initial_input_then_stays_fixed(spark, tmp_path):
    for num_groups in (1_000, 2_000):
        job = MatureLabels(spark, str(tmp_path))
        job.size_for(spark.range(num_groups * ROWS_PER_GROUP))
        assert job.groups() == 1_000


@pytest.mark.parametrize("groups", [1, 64])
def test_emits_only_changed_customer_and_preserves_exact_values(
    spark, tmp_path, groups
):
    schema = "customer_id string, version long, big long, amount double, day date, span array<int>"
    old_row = ("a", 2**62, 2**62 + 1, None, dt.date(1, 1, 1), [1, None])
    new_row = ("a", 2**62 + 1, None, 0.1, None, None)
    other_rows = [
        (key, 1, 1, 1.0, None, []) for key in ["a\0", "a\0b", *map(str, range(300))]
    ]
    input_dir, batches = f"{tmp_path}/inbox", []
    for records in ([old_row, *other_rows], [new_row, old_row, *other_rows]):
        create_local_df(spark, records, schema).write.parquet(input_dir, mode="append")
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        (
            to_history_stream(stream_df, F.lit(0), F.col("version"), groups=groups)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, _: batches.append(sorted(batch_df.collect()))
            )
            .trigger(availableNow=True)
            .start(checkpointLocation=f"{tmp_path}/progress")
            .awaitTermination()
        )
    assert batches[0] == sorted(
        (*record, False, True) for record in [old_row, *other_rows]
    )
    assert batches[1:] == [[(*old_row, True, False), (*new_row, False, True)]]


def test_payload_is_padded_with_null_rows_in_proportion_to_size():
    assert _pad_payload(b"rows", 3 * BYTES_PER_ROW)["parcel"].tolist() == [
        b"rows",
        None,
        None,
        None,
    ]
