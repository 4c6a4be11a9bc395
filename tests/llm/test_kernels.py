"""Test the NumPy kernels against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import batches
from ebbwatch.llm.components import contract_edges
from ebbwatch.llm.suffix_array import SuffixArray, Symbols, sort_suffixes
from ebbwatch.llm.words import RollingHasher, WordSplitRule, WordBatch
from tests.llm.corpus import clusters, tokenize

hypothesis_settings = settings(deadline=None, database=None, max_examples=150)
text_fragments = st.sampled_from(
    ["a", "A", "É", "é", "\0", " ", "\n", "\v", "\xa0", "1234567", "x" * 31]
)
texts = st.none() | st.lists(text_fragments).map("".join)
symbols = st.lists(st.integers(1, 3), min_size=1, max_size=60)
# Larger gaps between symbol values mean fewer symbols fit in one bit-packed prefix.
gaps = st.sampled_from([1, 2**12, 2**17, 2**25, 2**40])


@hypothesis_settings
@given(st.lists(texts, max_size=6), st.booleans())
def test_word_splitting_matches_regex_and_hashes_match_only_for_equal_words(
    batch, fold_case
):
    words = WordBatch(
        pa.array(["skipped", *batch], pa.string())[1:],
        WordSplitRule(fold_case=fold_case),
    )
    expected = [tokenize(text, fold=fold_case) for text in batch]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert words.spelled()[0].tobytes().decode() == "".join(
        f"{word} " for word in all_words
    )
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


@hypothesis_settings
@given(
    st.lists(st.sampled_from(["a", "bb", "ccc"]), min_size=4, max_size=80),
    st.integers(1, 4),
)
def test_rolling_hashes_match_only_for_equal_ngrams(words, width):
    starts = np.arange(len(words) - width + 1)
    hashes = RollingHasher(
        WordBatch(pa.array([" ".join(words)]), WordSplitRule()).hashes()
    )(starts, width)
    ngrams = [tuple(words[start : start + width]) for start in starts]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@hypothesis_settings
@given(symbols, st.integers(1, 70), gaps)
def test_suffixes_are_sorted_and_ranked_to_given_depth(values, depth, gap):
    order, ranks = sort_suffixes(gap * np.array(values), depth)
    prefixes = [tuple(values[start : start + depth]) for start in range(len(values))]
    assert sorted(order) == list(range(len(values)))
    assert [prefixes[start] for start in order] == sorted(prefixes)
    assert (
        len(set(prefixes))
        == len(set(ranks))
        == len(set(zip(prefixes, ranks, strict=True)))
    )


@hypothesis_settings
@given(
    symbols, st.lists(st.sampled_from([1, 2, 3, 4, 255]), min_size=1, max_size=60), gaps
)
def test_binary_search_finds_longest_match_and_all_occurrences(values, query, gap):
    index = SuffixArray(gap * np.array([*values, 0]), len(query))
    patterns = Symbols(gap * np.array(query))
    starts = np.arange(len(query))
    lengths, positions = index.longest_matches(patterns, starts, len(query) - starts)
    low, high = index.occurrences(patterns, starts, np.maximum(lengths, 1))
    for start, length in enumerate(lengths):
        assert values[positions[start] :][:length] == query[start : start + length]
        extended_match = query[start:][: length + 1]
        assert len(extended_match) == length or bytes(extended_match) not in bytes(
            values
        )
        pattern = query[start:][: max(length, 1)]
        expected_positions = [
            pos for pos in range(len(values)) if values[pos:][: len(pattern)] == pattern
        ]
        assert sorted(index.order[low[start] : high[start]]) == expected_positions


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_contraction_maps_each_node_to_smallest_node_in_its_component(edges):
    leaves, roots = contract_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = clusters(sum(edges, ()), edges)
    root_by_node = dict(zip(leaves.tolist(), roots.tolist(), strict=True))
    assert root_by_node == {
        node: root for node, (_, root) in expected.items() if node != root
    }


@pytest.mark.parametrize("batch_bytes", [1, 40, 10**6])
def test_groups_are_never_split_across_batches(monkeypatch, batch_bytes):
    monkeypatch.setattr(batches, "GROUP_BATCH_BYTES", batch_bytes)
    keys = np.repeat(np.arange(12), [1, 9, 1, 1, 2, 20, 1, 1, 1, 1, 3, 7])
    rebatched = batches._rebatch_by_group(pa.table({"key": keys}).to_batches(6), "key")
    keys_per_batch = [batch["key"].to_pylist() for batch in rebatched]
    assert sum(keys_per_batch, []) == keys.tolist()
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == 12
