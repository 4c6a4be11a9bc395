"""Test the n-gram Jaccard join and connected components against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import jaccard_join as module
from ebbwatch.llm import pair_search
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.jaccard_join import jaccard_join, remove_near_duplicates
from ebbwatch.sources.tables import create_local_df
from tests.llm.corpus import (
    BLANK_TEXTS,
    clusters,
    make_documents_df,
    random_text,
    tokenize,
)


def shingles(text, width):
    words = tokenize(text, fold=True)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(4)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_texts():
    """Return texts keyed by random ID, with similarities on both sides of any threshold."""
    rng = random.Random(1)
    originals = [
        random_text(seed, rng.choice([12, 70, 150]), rng.choice([4, 500]))
        for seed in range(12)
    ]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 4))
        for text in originals
        for _ in range(12)
    ]
    long_text = random_text(99, 60_000)
    texts += [long_text, long_text + " and one more", long_text[: len(long_text) // 2]]
    texts += [*BLANK_TEXTS * 2, "One", "oNE", "one two", " one\ttwo\n", "É", "é"]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(3, 0.9, 1_000), (2, 0.6, 3)]
)
def test_join_matches_all_pairs_comparison(
    spark, monkeypatch, width, threshold, block_rows
):
    monkeypatch.setattr(pair_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "BLOCK_BYTES", 100_000 * block_rows)
    texts = make_near_duplicate_texts()
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    similarities = {
        (a, b): Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
    }
    expected_pairs = {
        pair
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }

    graph = jaccard_join(make_documents_df(spark, texts.items()), width, threshold)
    expected = [
        (node, len(shingle_sets[node]), *info)
        for node, info in clusters(shingle_sets, expected_pairs).items()
    ]
    assert sorted(graph.clusters().collect()) == sorted(expected)
    classes = dict(
        graph.members.groupBy("representative").agg(F.collect_list("node")).collect()
    )
    pairs = graph.pairs().collect()
    intra_class_pairs = [
        pair for members in classes.values() for pair in combinations(members, 2)
    ]
    inter_class_pairs = [
        pair for a, b, _ in pairs for pair in product(classes[a], classes[b])
    ]
    assert sorted(
        tuple(sorted(pair)) for pair in intra_class_pairs + inter_class_pairs
    ) == sorted(expected_pairs)
    assert len(pairs) > 50 and all(
        similarity == float(similarities[a, b]) for a, b, similarity in pairs
    )


def test_templated_documents_collapse_to_one_class_only_if_they_meet_threshold(spark):
    long_template = random_text(1, 60)
    short_template = random_text(2, 9)
    records = [
        (i, f"{long_template if i < 3_000 else short_template} serial{i}")
        for i in range(4_000)
    ]
    graph = jaccard_join(make_documents_df(spark, records))
    assert graph.pairs().isEmpty()
    expected = [(i, 57, 2_999, 0) if i < 3_000 else (i, 6, 0, i) for i in range(4_000)]
    assert sorted(graph.clusters().collect()) == expected


def test_threshold_is_inclusive_and_duplicate_and_null_ids_are_handled(spark):
    text = "a b c d e f g h i j"
    other_text = "k l m n o p q r s t"
    records = [
        (1, text),
        (1, text),
        (2, text[:-2]),
        (2, "a"),
        (3, other_text),
        (4, other_text[:-4]),
    ]
    docs = make_documents_df(spark, [*records, (None, text)])
    deduped_df = remove_near_duplicates(docs, shingle_words=1, threshold=0.9)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 1, 1, 3, 4]


def test_empty_input_returns_empty_graph(spark):
    assert jaccard_join(make_documents_df(spark, [])).clusters().collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents_df(spark, []), threshold=0)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(1_500), 1_500)
    edges = [*zip(chain, chain[1:]), *((9_999, leaf) for leaf in range(2_000, 2_800))]
    degenerate_edges = [(5_000, 5_000), (None, 7), edges[0]]
    components_df = connected_components(
        create_local_df(spark, edges + degenerate_edges, "node long, other long")
    )
    expected = clusters(sum(edges, ()), edges)
    assert dict(components_df.collect()) == {
        node: root for node, (_, root) in expected.items()
    }
