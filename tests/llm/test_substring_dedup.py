"""Test substring deduplication against a reference implementation that indexes every n-gram."""

import random
from collections import Counter

import pytest

from ebbwatch.llm import batches
from ebbwatch.llm.substring_dedup import (
    strip_repeated_spans,
    find_repeated_spans,
    remove_repeated_spans,
)
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, random_text, tokenize


def reference_substring_dedup(records, window):
    """Yield the document ID, original word count and retained words for each record."""

    def get_ngrams(words):
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in records if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram |= dict.fromkeys(get_ngrams(tokenize(text)), doc_id)
    for doc_id, text in records:
        words, removed_positions = tokenize(text), set()
        for pos, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(pos, pos + window))
        yield doc_id, len(words), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3_000), (9, 2), (50, 500)])
def test_retained_words_match_reference_implementation(
    spark, monkeypatch, window, vocabulary
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 5_000)
    rng = random.Random(window)
    passages = [random_text(seed, 120, vocabulary).split() for seed in range(4)] + [
        ["la", "li"] * 60
    ]

    def make_overlapping_text(seed):
        excerpts = (
            rng.choice(passages)[rng.randrange(50) : rng.randrange(70, 120)]
            for _ in "ab"
        )
        return f"\n{random_text(seed, rng.choice([0, 1, 40]), vocabulary)}  ".join(
            map(" ".join, excerpts)
        )

    long_text = random_text(7, 40_000, vocabulary=10**6)
    texts = [
        *map(make_overlapping_text, range(10, 50)),
        *BLANK_TEXTS,
        long_text,
        f"new {long_text[5_000:]} end",
    ]
    records = list(
        zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True)
    )
    records += [
        records[0],
        (records[1][0], make_overlapping_text(99)),
        (None, texts[2]),
    ]

    stripped_rows = strip_repeated_spans(
        make_documents_df(spark, records), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, tuple(tokenize(row.text))) for row in stripped_rows
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(records, window))
    assert all(
        row.n_removed == row.n_words - len(tokenize(row.text)) for row in stripped_rows
    )


def test_repeated_passage_merges_into_one_span_per_document(spark):
    passage = random_text(1, 300)
    records = [(i, f"in{i} " * (i + 1) + f"{passage} out{i}") for i in range(60)]
    spans_df = find_repeated_spans(make_documents_df(spark, records)).drop("text_hash")
    assert sorted(spans_df.collect()) == [(i, i + 1, 300, 0, 1) for i in range(1, 60)]


def test_preserves_whitespace_and_columns_and_drops_fully_duplicated_documents(spark):
    records = [
        (1, " a b c a b c "),
        (2, "x\n\na  b c\ty\nz a b c\n"),
        (3, "b c a"),
        (4, None),
    ]
    deduped_df = remove_repeated_spans(make_documents_df(spark, records), window=3)
    expected_df = make_documents_df(spark, [records[0], (2, "x\n\ny\nz"), records[3]])
    assert (
        deduped_df.columns == expected_df.columns
        and sorted(deduped_df.collect()) == expected_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert strip_repeated_spans(make_documents_df(spark, [])).collect() == []
