"""Test virtual-slot sharding: balance, round trip and rebalancing."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbwatch.llm.sharding import (
    ShardMap,
    find_moved_records,
    plan_shards,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, random_text

TEXTS = [
    *BLANK_TEXTS,
    random_text(0, 4_000),
    *(random_text(seed, seed % 90) for seed in range(1_000)),
]
RECORDS = [
    *enumerate(TEXTS + ["a third are copies " * 20] * 500),
    (7, TEXTS[7]),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, RECORDS)


def get_shard_sizes(docs, shard_map):
    totals = (
        build_shard_manifest(docs, shard_map).groupBy("shard").sum("size").collect()
    )
    return np.array([size for _, size in totals])


def test_shard_files_contain_each_row_once_in_manifest_order(docs, tmp_path):
    shard_map = plan_shards(docs, 4, f"{tmp_path}/maps")
    write_shards(docs, shard_map, f"{tmp_path}/shards")
    written_records, expected_manifest = [], []
    for shard in range(4):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        rows = [
            row
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        for position, row in enumerate(rows):
            doc_id = row["doc_id"]
            content = (row["text"] or "").encode()
            written_records.append((doc_id, row["text"]))
            expected_manifest.append(
                (doc_id, len(content) + 1, zlib.crc32(content), shard, position)
            )
    assert Counter(written_records) == Counter(RECORDS)
    manifest_df = build_shard_manifest(docs, shard_map).drop("virtual_slot")
    assert Counter(manifest_df.collect()) == Counter(expected_manifest)


def test_rebalancing_versions_shard_map_and_minimizes_data_movement(
    spark, docs, tmp_path
):
    initial, unchanged, scaled_up, scaled_down = (
        plan_shards(docs, n, str(tmp_path)) for n in (4, 4, 5, 3)
    )
    assert initial == unchanged and [
        plan.version for plan in (initial, scaled_up, scaled_down)
    ] == [1, 2, 3]
    assert ShardMap.load(spark, str(tmp_path)) == scaled_down
    assert ShardMap.load(spark, str(tmp_path), version=1) == initial
    for shard_map in (initial, scaled_up, scaled_down):
        sizes = get_shard_sizes(docs, shard_map)
        assert len(sizes) == shard_map.shards and np.ptp(sizes) <= 0.002 * sizes.mean()
    moved_chars = sum(
        len(row.text or "")
        for row in find_moved_records(docs, initial, scaled_up).collect()
    )
    assert moved_chars / sum(len(text or "") for _, text in RECORDS) == pytest.approx(
        1 / 5, abs=0.02
    )
    with pytest.raises(FileExistsError):
        initial.save(spark, str(tmp_path))


def test_empty_input_returns_shard_map_and_empty_manifest(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    shard_map = plan_shards(empty_df, 8, str(tmp_path))
    assert set(shard_map.shard_of_slot) == set(range(8))
    assert build_shard_manifest(empty_df, shard_map).collect() == []
    with pytest.raises(ValueError, match="not to 0"):
        plan_shards(empty_df, 0, str(tmp_path))
