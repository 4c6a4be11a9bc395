"""Test sequence packing: optimality conditions for the plan and a round trip for the sequences."""

import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbwatch.llm.packing import assemble_sequences, pack_documents, pack_chunks
from ebbwatch.llm.packing_plan import (
    enumerate_exact_strategies,
    pack_best_fit_decreasing,
    plan_packing,
    solve_strategy_counts,
)
from ebbwatch.llm.tokens import resolve_tokenizer_path
from ebbwatch.sources.tables import create_local_df
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
)

counts = st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**11]) | st.integers(0, 50)
histograms = st.lists(counts, min_size=1, max_size=24).map(
    lambda bin_counts: np.array([0, *bin_counts])
)
hypothesis_settings = settings(deadline=None, database=None, max_examples=200)


def count_pieces_used(plan, num_bins):
    strategy_histograms = (
        count * np.bincount(strategy, minlength=num_bins)
        for strategy, count in plan.items()
    )
    return sum(strategy_histograms, np.zeros(num_bins, np.int64))


def test_enumerates_all_exact_fit_strategies_up_to_max_depth():
    combos_by_depth = (
        combinations_with_replacement(range(12, 0, -1), depth) for depth in (1, 2, 3)
    )
    expected = [
        combo for combos in combos_by_depth for combo in combos if sum(combo) == 12
    ]
    assert sorted(enumerate_exact_strategies(12, 3)) == sorted(expected)


@hypothesis_settings
@given(histograms, st.integers(1, 4))
def test_strategy_counts_minimize_squared_error(histogram, depth):
    strategy_counts = solve_strategy_counts(histogram, depth)
    capacity = len(histogram) - 1
    weighted_residual = (
        np.arange(capacity + 1)
        * (histogram - count_pieces_used(strategy_counts, capacity + 1))
        / capacity
    )
    tolerance = 1e-7 * max(histogram.max(), 1)
    for strategy in enumerate_exact_strategies(capacity, depth):
        slope = weighted_residual[list(strategy)].sum()
        assert (
            strategy_counts[strategy] >= 0
            and (abs(slope) if strategy_counts[strategy] else slope) <= tolerance
        )


@hypothesis_settings
@given(histograms, st.integers(1, 4))
def test_plan_assigns_every_chunk_exactly_once(histogram, depth):
    plan = plan_packing(histogram, depth)
    assert count_pieces_used(plan, len(histogram)).tolist() == histogram.tolist()
    assert all(0 < sum(strategy) < len(histogram) for strategy in plan)


def test_least_squares_finds_perfect_packing_missed_by_best_fit_decreasing():
    histogram = np.bincount([4] * 600 + [3] * 1_200, minlength=11)
    assert plan_packing(histogram, depth=3) == {(4, 3, 3): 600}
    assert pack_best_fit_decreasing(histogram).total() == 700


@pytest.mark.parametrize("window", [64, 1_000])
def test_documents_round_trip_through_packed_sequences(spark, window):
    texts = [
        *BLANK_TEXTS,
        random_text(0, 4_000),
        *(random_text(seed, seed % 70) for seed in range(200)),
    ]
    records = [*enumerate(texts + ["all alike"] * 100), (9, texts[9]), (None, "no id")]
    packed_df = pack_documents(
        make_documents_df(spark, records), resolve_tokenizer_path(), 2, window
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, window, -1).collect()
    }

    actual = Counter()
    for chunk in packed_df.collect():
        token_ids = sequences[chunk.sequence_id].input_ids[chunk.offset :][
            : chunk.length
        ]
        assert zlib.crc32(np.array(token_ids, "<u4")) == chunk.ids_crc32
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *token_ids] += 1
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = Counter()
    for doc_id, text in records:
        token_ids = [*tokenizer.encode(text or "").ids, 2]
        for start in range(0, len(token_ids), window):
            expected[
                doc_id, start, len(token_ids), *token_ids[start : start + window]
            ] += 1
    assert actual == expected

    assert sorted(sequences) == list(range(len(sequences)))
    padding = [row.input_ids.count(-1) for row in sequences.values()]
    assert padding == [window - sum(row.lengths) for row in sequences.values()]
    assert sum(padding) < 0.02 * window * len(sequences)


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [
        ([9] * 1_820, 4),
        ([1] * 8_192, 2),
        ([4_089, 7] * 30, 30),
        ([2_041, 2_043, 12] * 20 + [2_048] * 10, 25),
    ],
    ids=["short", "blank", "beside long ones", "beside pairs"],
)
def test_chunks_occupy_only_their_actual_length(spark, lengths, fewest):
    records = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    chunks_df = create_local_df(spark, records, "doc_id long, start long, length long")
    packed_rows = pack_chunks(chunks_df, window=4_096).collect()
    end_offsets = Counter()
    for chunk in sorted(packed_rows, key=lambda row: row.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert sorted(chunk[:3] for chunk in packed_rows) == records
    assert (
        sorted(end_offsets) == list(range(fewest))
        and max(end_offsets.values()) <= 4_096
    )


def test_preserves_chunk_columns_and_rejects_invalid_lengths(spark):
    records = [
        (1, 0, 5, "old"),
        (2, 0, 3, "old"),
        (3, 0, None, "old"),
        (4, 0, 9, "old"),
    ]
    chunks_df = create_local_df(
        spark, records, "doc_id long, start long, length int, offset string"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, window=8)
    packed_df = pack_chunks(
        with_clashing_columns(chunks_df.filter("doc_id < 3")), window=8
    )
    actual = packed_df.select("doc_id", "sequence_id", "offset", "size").collect()
    assert sorted(actual) == [(1, 0, 0, "size"), (2, 0, 5, "size")]


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(), end_id=2
        ).collect()
        == []
    )
