"""Test embedding near-deduplication against an all-pairs comparison of synthetic vectors."""

import math

import numpy as np
import pytest

from ebbwatch.llm import pair_search
from ebbwatch.llm.embedding_dedup import HashTables, cosine_join
from ebbwatch.sources.tables import create_local_df
from tests.llm.corpus import clusters, with_clashing_columns


def embeddings(spark, records):
    df = create_local_df(
        spark, records, "vec_id long, embedding array<double>, label int"
    )
    return with_clashing_columns(df.coalesce(2))


def test_no_false_positives_and_high_recall_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(pair_search, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(61, 32)).repeat([200, *[6] * 60], axis=0)
    vectors = centroids + 0.26 * rng.normal(size=centroids.shape)
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1) * (labels[:, None] == labels)
    expected_pairs = set(map(tuple, np.argwhere(cosines >= 0.93).tolist()))

    records = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    graph = cosine_join(embeddings(spark, records), 0.93, within="label")
    actual_pairs = {(a, b): cosine for a, b, cosine in graph.pairs().collect()}
    assert (
        actual_pairs.keys() <= expected_pairs
        and len(actual_pairs) >= 0.995 * len(expected_pairs) > 1_000
    )
    assert actual_pairs == pytest.approx({pair: cosines[pair] for pair in actual_pairs})
    actual_clusters = {row.vec_id: row[1:] for row in graph.clusters().collect()}
    assert actual_clusters == clusters(range(len(vectors)), actual_pairs)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    records = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    records += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (1, None, 1),
        (2, [1.0, 2.0], 1),
    ]
    records += [(3, [1e300, 2e300], 1), (4, [1e-300, 2e-300], 1), (None, [1.0, 2.0], 1)]
    records += [(5, [1.0, 2.0, 0.0], 1), (6, [1.0, 2.0], 2), (7, [-1.0, -2.0], 1)]
    records += [(8, [1.0, 2.0], None), (9, [1.0, 2.0], None)]
    actual = (
        cosine_join(embeddings(spark, records), within="label").clusters().collect()
    )
    singletons = [(vec_id, 0, vec_id) for vec_id in (*range(5, 10), *range(100, 112))]
    assert sorted(actual) == [*((vec_id, 3, 1) for vec_id in range(1, 5)), *singletons]


def test_empty_input_returns_empty_graph(spark):
    assert cosine_join(embeddings(spark, [])).clusters().collect() == []


@pytest.mark.parametrize("rows", [0, 10**4, 10**10])
def test_hash_tables_meet_recall_and_bucket_size_targets_at_any_scale(rows):
    tables = HashTables.sized_for(rows, threshold=0.93, recall=0.99)
    collision_prob = (1 - math.acos(0.93) / math.pi) ** tables.bits
    assert (1 - collision_prob) ** tables.count < 0.01 and rows / 2**tables.bits <= 64
