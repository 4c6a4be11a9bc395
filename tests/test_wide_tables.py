"""Tests for wide keyed tables, which deduplicate by ranking keys without shuffling full rows."""

import re

import pytest
from ebbwatch.stores.keyed_table import TOMBSTONE_COL, KeyedTable
from tests.compare import assert_same_rows


@pytest.mark.parametrize("version", [None, "version"])
def test_wide_read_matches_full_row_deduplication(spark, tmp_path, version):
    regular_table, wide_table = (
        KeyedTable(spark, str(tmp_path), ["id"], version=version, wide=is_wide)
        for is_wide in (False, True)
    )
    for step in (2, 3, 1_001):
        changes_df = spark.range(0, 20_000, step, 2).selectExpr(
            "id",
            f"id * {step} % 5 AS version",
            f"id % {step + 8} = 0 AS {TOMBSTONE_COL}",
        )
        wide_table.upsert(changes_df)
    expected = regular_table.read().toArrow()
    assert_same_rows(wide_table.read(), expected)
    assert_same_rows(wide_table.read(as_of=1), regular_table.read(as_of=1))
    wide_table.compact()
    assert_same_rows(wide_table.read(), expected)
