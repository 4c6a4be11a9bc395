"""Test benchmark decontamination against a brute-force n-gram scan."""

import pytest

from ebbwatch.llm import batches, decontamination
from ebbwatch.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from ebbwatch.sources.tables import create_local_df
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
    tokenize,
)

BENCHMARK_ITEMS = [
    *((seed, random_text(seed, 14, vocabulary=3)) for seed in range(8)),
    (8, "What's   the CAPITAL?"),
    (8, "an item in two rows"),
    (9, "la " * 30),
    (None, "nameless item"),
    *((10, text) for text in [*BLANK_TEXTS, "?!"]),
]
TEXTS = [
    *(random_text(100 + seed, 50, vocabulary=3) for seed in range(20)),
    *BLANK_TEXTS,
    "so: what S the-capital, what's the capital",
    "what's the",
    "capital",
    "an item in two rows; a nameless item",
    "la " * 40,
    random_text(1, 30_000) + " WHAT'S THE CAPITAL",
]


def split(text):
    return tokenize(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold=True)


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("block_bytes", [400, 10**6])
def test_contamination_matches_brute_force_scan(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(batches, "SLICE_BYTES", 2 * block_bytes)
    items_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        words = split(text)
        for start in range(max(len(words) - 5, 1) if words else 0):
            items_by_ngram.setdefault(tuple(words[start : start + 6]), set()).add(
                item_id
            )
    expected = []
    for doc_id, words in enumerate(map(split, TEXTS)):
        ngrams = (
            (pos, tuple(words[pos : pos + n]))
            for pos in range(len(words))
            for n in range(1, 7)
        )
        matches = [(pos, ngram) for pos, ngram in ngrams if ngram in items_by_ngram]
        matched_positions = {
            pos + offset for pos, ngram in matches for offset in range(len(ngram))
        }
        item_ids = {item for _, ngram in matches for item in items_by_ngram[ngram]} - {
            None
        }
        expected.append(
            (doc_id, len(words), sorted(matched_positions), sorted(item_ids))
        )

    docs = make_documents_df(
        spark, [*enumerate(TEXTS), (0, TEXTS[0]), (None, "nameless item")]
    )
    assert (
        sorted(
            find_contamination(
                docs, make_benchmark_df(spark, BENCHMARK_ITEMS * 2), 6
            ).collect()
        )
        == expected
    )


def test_finds_longest_match_and_location_for_each_benchmark_suffix(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    items = dict(BENCHMARK_ITEMS[:9])
    texts = TEXTS[:-1]
    corpus = " | ".join(" ".join(split(text)) for text in ["", *texts, ""])
    matches_df = longest_matches(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, items.items()),
    )
    matches = matches_df.collect()
    assert len(matches) == sum(len(split(text)) for text in items.values())
    for item_id, item_start, length, doc_id, doc_start in matches:
        suffix = split(items[item_id])[item_start:]
        assert split(texts[doc_id])[doc_start:][:length] == suffix[:length]
        assert (
            length == len(suffix) or f" {' '.join(suffix[: length + 1])} " not in corpus
        )


@pytest.mark.parametrize("block_bytes", [400, 10**6])
def test_removes_contaminated_rows_and_preserves_columns(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    clean = [(1, "x"), (2, "nameless"), (3, None)]
    contaminated = [
        (1, "a nameless item"),
        *((None, text) for _, text in BENCHMARK_ITEMS[:10]),
    ]
    result_df = remove_contaminated(
        make_documents_df(spark, contaminated + clean),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert sorted(result_df.collect()) == make_documents_df(spark, clean).collect()


def test_handles_empty_benchmark_or_documents(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, 2, [], [])]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
