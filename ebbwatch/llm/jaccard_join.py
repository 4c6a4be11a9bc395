"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Shingle sets are sorted by ascending document frequency. Two sets that meet the threshold must share
a shingle in their short prefixes, so only the prefixes are joined. The length, positional and
suffix filters of Xiao et al. (2008) prune the candidates, and each remaining pair is verified once.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    factorize,
    from_binary_array,
    list_sums,
    matrix_to_binary_array,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
    to_binary_array,
)
from ebbwatch.llm.batches import (
    Columns,
    select_texts_with_id,
    map_batches,
    numbers,
    iter_text_slices,
)
from ebbwatch.llm.pair_search import (
    Pairs,
    SimilarityGraph,
    group_exact_duplicates,
    find_candidates,
    assign_representatives_to_cells,
    verify_candidates,
)
from ebbwatch.llm.words import RollingHasher, WordSplitRule, WordBatch
from ebbwatch.sources.workspace import checkpoint

WORD_RULE = WordSplitRule(fold_case=True)
BLOCK_BYTES = 6 * 1024 * 1024
SUFFIX_PARTS = 32

_ROW_OVERHEAD_BYTES = 32
_PREFIX_ENTRY_SCHEMA = "bucket long, node long, cell long, n_shingles long, rest long, earlier long, suffix binary"


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarityGraph:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than ``shingle_words`` words yields one shingle. A null or blank text
    yields none and matches nothing. Texts are never truncated. The threshold is inclusive.
    Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the
    lexicographically greatest text. Other columns are ignored, and empty input returns an empty
    graph. The graph's ``members`` include an ``n_shingles`` column.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    sets = checkpoint(
        _build_frequency_ordered_sets(
            select_texts_with_id(docs), shingle_words, min_similarity
        )
    )
    members = group_exact_duplicates(sets.select("node", "n_shingles", "digest"))
    representatives = assign_representatives_to_cells(
        sets.filter(F.col("prefix") > 0).drop("digest"),
        members,
        locality=F.col("min_hashes"),
        size_in_bytes=F.octet_length("shared"),
    )
    entries = checkpoint(
        map_batches(representatives, _build_prefix_entries, _PREFIX_ENTRY_SCHEMA)
    )
    candidates = find_candidates(
        entries, partial(_filter_candidate_pairs, min_similarity)
    )
    links = verify_candidates(
        candidates,
        representatives,
        partial(_compute_jaccard_similarities, min_similarity),
    )
    return SimilarityGraph("doc_id", members, links)


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster, preserving all columns.

    Rows with the same id are kept or dropped together. Rows with a null id are always kept.
    """
    clusters = jaccard_join(docs, shingle_words, threshold).clusters()
    duplicates = clusters.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _build_frequency_ordered_sets(
    texts: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Build each document's shingle set, sorted by corpus-wide document frequency.

    Documents are hash-partitioned into blocks and shingles into the same number of hash ranges,
    both of bounded size. Per-block counts are aggregated by range, and the resulting frequencies
    are cogrouped back with each block. The frequency table therefore scales with the corpus, and
    a hot shingle costs only one entry per block.
    """
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    n_blocks = math.ceil((texts.agg(F.sum(row_bytes)).first()[0] or 1) / BLOCK_BYTES)
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(
        lambda block: _count_block_shingles(block, shingle_words, n_blocks),
        "range long, block long, keys binary, counts binary",
    )
    frequencies = partial_counts.groupBy("range").applyInArrow(
        _aggregate_shingle_frequencies, "range long, block long, rarities binary"
    )
    return blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        lambda block, block_freqs: _sort_shingles_by_frequency(
            block, block_freqs, shingle_words, least
        ),
        "node long, n_shingles long, digest binary, prefix long, min_hashes long, shared binary",
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the size of each set."""
    words = WordBatch(texts, WORD_RULE)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = splitmix64(
        RollingHasher(words.hashes())(starts, np.repeat(widths, counts))
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles, parent_indices(counts))
    return shingles[is_first], list_sums(is_first, offsets)


def _build_block_shingle_sets(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct ids, their concatenated shingle sets, and the set sizes."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    deduplicated = sorted_block.filter(
        run_start_mask(sorted_block["doc_id"].to_numpy())
    )
    texts = deduplicated["text"].combine_chunks()
    sets = [
        _build_shingle_sets(texts[rows], shingle_words)
        for rows in iter_text_slices(texts)
    ]
    return deduplicated["doc_id"].to_numpy(), *map(
        np.concatenate, zip(*sets, strict=True)
    )


def _count_block_shingles(
    block: pa.Table, shingle_words: int, n_ranges: int
) -> pa.Table:
    """Count the block's documents that contain each shingle, with one row per hash range.

    Shingles are keyed by 32 bits within a range. A collision only overestimates their frequency.
    """
    _, shingles, _ = _build_block_shingle_sets(block, shingle_words)
    distinct_shingles, counts = np.unique(shingles, return_counts=True)
    range_ids = ((distinct_shingles >> 32) * n_ranges >> 32).astype(np.int64)
    offsets = run_offsets(range_ids)
    return pa.table(
        {
            "range": range_ids[offsets[:-1]],
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "keys": to_binary_array(distinct_shingles.astype(np.uint32), offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _aggregate_shingle_frequencies(tallies: pa.Table) -> pa.Table:
    """Return log-scaled document frequencies for each block's shingles, where 0 means unique."""
    keys, offsets = from_binary_array(tallies["keys"].combine_chunks(), np.uint32)
    counts, _ = from_binary_array(tallies["counts"].combine_chunks(), np.uint32)
    ids = factorize(keys)
    log_freqs = np.ceil(4 * np.log2(np.bincount(ids, counts))).astype(np.uint8)
    group_keys = tallies.select(["range", "block"])
    return group_keys.append_column(
        "rarities", to_binary_array(log_freqs[ids], offsets)
    )


def _sort_shingles_by_frequency(
    block: pa.Table, frequencies: pa.Table, shingle_words: int, least: Fraction
) -> pa.Table:
    """Sort each document's ``shared`` shingles rarest first, and count those in its ``prefix``.

    Shingles unique to one document sort first and cannot match, so they are only counted. Most
    prefixes contain nothing else; those documents have no links and need no ``shared`` list.

    Sets of equal size that differ only in unique shingles are equally similar to any other set. If
    they also meet the threshold with each other, they get the same ``digest`` and are treated as
    exact duplicates. A million documents generated from one template are thus verified only once.
    """
    doc_ids, shingles, sizes = _build_block_shingle_sets(block, shingle_words)
    offsets = lengths_to_offsets(sizes)
    doc_indices = parent_indices(sizes)
    freq_bytes = b"".join(frequencies.sort_by("range")["rarities"].to_pylist())
    log_freqs = np.frombuffer(freq_bytes, np.uint8)[
        np.unique(shingles, return_inverse=True)[1]
    ]
    full_prefix_lengths = np.minimum(sizes, sizes - _ceil_multiply(sizes, least) + 1)
    prefix_lengths = np.maximum(
        full_prefix_lengths - list_sums(log_freqs == 0, offsets), 0
    )

    shared_indices = np.flatnonzero((log_freqs > 0) & (prefix_lengths > 0)[doc_indices])
    shared_indices = shared_indices[
        np.argsort(
            doc_indices[shared_indices] * 256 + log_freqs[shared_indices], stable=True
        )
    ]
    shared = shingles[shared_indices]
    shared_offsets = lengths_to_offsets(
        np.bincount(doc_indices[shared_indices], minlength=len(sizes))
    )
    min_hashes = np.zeros(len(sizes), np.uint64)
    for permuted in (shared, splitmix64(shared)):
        min_hashes[prefix_lengths > 0] += np.minimum.reduceat(
            permuted, shared_offsets[:-1][prefix_lengths > 0]
        )
    digests = [f"alone {doc_id}".encode() for doc_id in doc_ids.tolist()]
    is_collapsible = (prefix_lengths > 0) & (
        np.diff(shared_offsets) >= _min_required_overlap(sizes, sizes, least)
    )
    for doc_index in np.flatnonzero(is_collapsible):
        doc_shingles = shared[shared_offsets[doc_index] : shared_offsets[doc_index + 1]]
        digests[doc_index] = xxhash.xxh3_128_digest(
            doc_shingles, seed=int(sizes[doc_index])
        )
    return pa.table(
        {
            "node": doc_ids,
            "n_shingles": sizes,
            "digest": digests,
            "prefix": prefix_lengths,
            "min_hashes": min_hashes.view(np.int64),
            "shared": to_binary_array(shared, shared_offsets),
        }
    )


def _build_prefix_entries(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Emit one inverted index entry per prefix shingle, with the columns the filters need.

    ``rest`` is the number of shingles that follow. ``suffix`` is a histogram of those shingles over
    ``SUFFIX_PARTS`` fixed hash bins, with counts modulo 256; the difference between two histograms
    gives a lower bound on the suffixes' Hamming distance. ``earlier`` is the preceding shingle.
    """
    for rows in iter_text_slices(batch["shared"]):
        sets = batch[rows]
        nodes, cells, sizes, prefix_lengths = numbers(
            sets, "node", "cell", "n_shingles", "prefix"
        )
        shared, offsets = from_binary_array(sets["shared"], np.int64)
        positions = concat_ranges(offsets[:-1], prefix_lengths)
        doc_indices = parent_indices(prefix_lengths)
        is_first = positions == offsets[doc_indices]
        prev_shingles = np.where(
            is_first,
            splitmix64(nodes).view(np.int64)[doc_indices],
            shared[positions - 1],
        )

        bins = shared % SUFFIX_PARTS
        total_counts = np.zeros((len(sets), SUFFIX_PARTS), np.uint8)
        np.add.at(
            total_counts.ravel(),
            parent_indices(np.diff(offsets)) * SUFFIX_PARTS + bins,
            np.uint8(1),
        )
        one_hot = np.eye(SUFFIX_PARTS, dtype=np.uint8)[bins[positions]]
        running_counts = np.cumulative_sum(
            one_hot, axis=0, dtype=np.uint8, include_initial=True
        )
        suffix_counts = (
            total_counts + running_counts[lengths_to_offsets(prefix_lengths)[:-1]]
        )[doc_indices] - running_counts[1:]
        suffix_lengths = offsets[doc_indices + 1] - positions - 1
        entry_columns = (
            nodes[doc_indices],
            cells[doc_indices],
            sizes[doc_indices],
            suffix_lengths,
        )
        yield shared[positions], *entry_columns, prev_shingles, matrix_to_binary_array(
            suffix_counts
        )


def _filter_candidate_pairs(
    least: Fraction, entries: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> Pairs:
    """Keep pairs that could reach similarity ``least``, assuming this is their first shared shingle."""
    sizes, suffix_lengths, prev_shingles = numbers(
        entries, "n_shingles", "rest", "earlier"
    )
    prev_differs = prev_shingles[first] != prev_shingles[second]
    first = first[prev_differs]
    second = second[prev_differs]

    min_overlap = _min_required_overlap(sizes[first], sizes[second], least)
    passes_length = np.minimum(sizes[first], sizes[second]) >= min_overlap
    passes_position = (
        1 + np.minimum(suffix_lengths[first], suffix_lengths[second]) >= min_overlap
    )
    passes_both = passes_length & passes_position
    first = first[passes_both]
    second = second[passes_both]
    min_overlap = min_overlap[passes_both]

    suffix_counts = from_binary_array(entries["suffix"], np.uint8)[0].reshape(
        -1, SUFFIX_PARTS
    )
    count_diffs = suffix_counts[first] - suffix_counts[second]
    min_distance = np.minimum(count_diffs, -count_diffs).sum(axis=1, dtype=np.int64)
    passes_suffix = min_distance <= suffix_lengths[first] + suffix_lengths[
        second
    ] - 2 * (min_overlap - 1)
    return first[passes_suffix], second[passes_suffix]


def _compute_jaccard_similarities(
    least: Fraction, sets: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities, returning NaN for pairs below ``least``.

    Each set is loaded into a membership mask once and then probed by all of its candidates.
    """
    shared, offsets = from_binary_array(sets["shared"], np.int64)
    ids, lengths = factorize(shared), np.diff(offsets)
    is_member = np.zeros(len(ids), bool)
    overlaps = np.empty(len(first), np.int64)
    for start, end in pairwise(run_offsets(first).tolist()):
        build_ids = ids[offsets[first[start]] : offsets[first[start] + 1]]
        probe_rows = second[start:end]
        is_member[build_ids] = True
        matches = is_member[
            ids[concat_ranges(offsets[probe_rows], lengths[probe_rows])]
        ]
        overlaps[start:end] = list_sums(
            matches, lengths_to_offsets(lengths[probe_rows])
        )
        is_member[build_ids] = False
    sizes = sets["n_shingles"].to_numpy()
    meets_threshold = overlaps >= _min_required_overlap(
        sizes[first], sizes[second], least
    )
    return np.where(
        meets_threshold, overlaps / (sizes[first] + sizes[second] - overlaps), np.nan
    )


def _min_required_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, least: Fraction
) -> np.ndarray:
    return _ceil_multiply(sizes + other_sizes, least / (1 + least))


def _ceil_multiply(counts: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-counts * factor.numerator // factor.denominator)
