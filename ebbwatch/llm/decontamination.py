"""Benchmark contamination detection using suffix arrays over the training text.

Each task builds suffix arrays over shards of its input documents and searches them for every
suffix of every benchmark item. Training text is never shuffled. The benchmark is broadcast in
blocks of bounded size, and each additional block costs another pass over the documents.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    range_coverage_mask,
    factorize,
    distinct,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices,
    to_list_array,
)
from ebbwatch.llm.batches import (
    Columns,
    select_texts_with_id,
    map_partitions,
    iter_text_slices,
)
from ebbwatch.llm.suffix_array import SuffixArray, Symbols
from ebbwatch.llm.words import NOT_ALPHANUMERIC, WordSplitRule, WordBatch
from ebbwatch.sources.workspace import checkpoint

WORD_RULE = WordSplitRule(NOT_ALPHANUMERIC, fold_case=True)
BENCHMARK_BLOCK_BYTES = 4 * 1024 * 1024
POSITIONS_PER_CHUNK = 1_000_000

# Documents and items use different end sentinels, so a match cannot extend past the end of either.
_DOCUMENT_END, _ITEM_END, _FIRST_WORD = range(3)


class _BenchmarkBlock:
    """An encoded benchmark block. Suffix ``s`` spans from its word ``s`` to that item's end."""

    def __init__(self, items: pa.Table) -> None:
        words = WordBatch(items["text"].combine_chunks(), WORD_RULE)
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
        self.symbols = Symbols(
            np.insert(symbols + _FIRST_WORD, words.offsets[1:], _ITEM_END)
        )
        self.item_of = parent_indices(words.counts)
        self.starts = np.arange(len(words)) + self.item_of
        self.item_lengths = words.counts[self.item_of]
        self.lengths = self.item_lengths - concat_ranges(0, words.counts)


class _ShardSearch:
    """A suffix array over one document shard, with the longest match for each benchmark suffix."""

    def __init__(self, texts: pa.Array, block: _BenchmarkBlock) -> None:
        words = WordBatch(texts, WORD_RULE)
        vocab_size = len(block.vocabulary)
        symbols = factorize(np.concatenate([block.vocabulary, words.hashes()]))[
            vocab_size:
        ]
        sequence = np.insert(symbols + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
        self.tests, self.word_counts = block, words.counts
        self.offsets = lengths_to_offsets(words.counts + 1)
        self.index = SuffixArray(sequence, depth=block.lengths.max(initial=1))
        self.lengths, self.places = self.index.longest_matches(
            block.symbols, block.starts, block.lengths
        )

    def matches(self, doc_ids: pa.Array, min_words: int) -> Columns:
        """Return the location and length of each suffix's longest match of ``min_words`` or more."""
        block = self.tests
        matched = np.flatnonzero(self.lengths >= min_words)
        doc_indices = self._doc_at(self.places[matched])
        return (
            block.ids.take(block.item_of[matched]),
            (block.item_lengths - block.lengths)[matched],
            self.lengths[matched],
            doc_ids.take(doc_indices),
            self.places[matched] - self.offsets[doc_indices],
        )

    def hits(self, doc_ids: pa.Array, window: int) -> Columns:
        """Return each document's ID and word count, followed by the ``quotations`` columns."""
        return doc_ids, self.word_counts, *self.quotations(window)

    def quotations(self, window: int) -> tuple[pa.Array, pa.Array]:
        """Return each document's word positions in matching windows, and the matched item IDs."""
        block = self.tests
        widths = np.minimum(block.item_lengths, window)
        matched = np.flatnonzero(self.lengths >= widths)
        low, high = self.index.occurrences(
            block.symbols, block.starts[matched], widths[matched]
        )
        windows = np.stack([low, high - low, widths[matched], block.item_of[matched]])
        low, counts, widths, item_indices = np.unique(windows, axis=1)

        is_hit = np.zeros(self.offsets[-1], bool)
        pair_keys = np.empty(0, np.int64)
        for chunk in slices(counts, POSITIONS_PER_CHUNK):
            positions = self.index.order[concat_ranges(low[chunk], counts[chunk])]
            is_hit |= range_coverage_mask(
                len(is_hit), positions, positions + widths[chunk].repeat(counts[chunk])
            )
            new_keys = self._doc_at(positions) * len(block.ids) + item_indices[
                chunk
            ].repeat(counts[chunk])
            pair_keys = distinct(np.concatenate([pair_keys, new_keys]))
        doc_indices, item_indices = np.divmod(pair_keys, max(len(block.ids), 1))
        positions = np.flatnonzero(is_hit)
        hit_words = positions - self.offsets[self._doc_at(positions)]
        return (
            to_list_array(
                hit_words, lengths_to_offsets(list_sums(is_hit, self.offsets))
            ),
            to_list_array(
                block.ids.take(item_indices),
                np.searchsorted(doc_indices, np.arange(len(self.offsets))),
            ),
        )

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 1
) -> DataFrame:
    """Return each benchmark suffix's longest exact match in any document, if at least ``min_words``.

    Output columns are ``item_id``, ``item_start``, ``length``, and one match location as ``doc_id``
    and ``doc_start``. Ties are broken arbitrarily. Positions are zero-based word offsets. Edge
    cases are handled as in ``find_contamination``.
    """
    columns_ddl = "item_start long, length long, doc_id long, doc_start long"
    result_fn = partial(_ShardSearch.matches, min_words=max(min_words, 1))
    matches_df = _search_shards(
        docs,
        benchmark,
        result_fn,
        f"item_id {_get_item_id_type(benchmark)}, {columns_ddl}",
    )
    longest = F.max(F.struct("length", "doc_id", "doc_start")).alias("longest")
    suffix_keys = ["item_id", "item_start"]
    return (
        matches_df.groupBy(*suffix_keys).agg(longest).select(*suffix_keys, "longest.*")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each document's ``n_words``, ``hit_words`` positions and matched ``item_ids``.

    A word is a hit if it is part of a match of ``window`` consecutive words from a benchmark item,
    or of an entire shorter item. Words are runs of digits, letters and non-ASCII characters, with
    only A to Z lowercased. Texts are never truncated.

    Null or wordless texts on either side match nothing, as does an empty benchmark. Rows that share
    a ``doc_id`` are merged into one row with the maximum word count and the union of their hits;
    rows with a null ``doc_id`` are dropped. Item IDs are deduplicated, and an item with a null
    ``item_id`` still produces hits but is not listed. Other columns are ignored. Empty input
    produces empty output.
    """

    def merge_arrays(col_name: str) -> Column:
        values = F.array_compact(F.flatten(F.collect_set(col_name)))
        return F.sort_array(F.array_distinct(values)).alias(col_name)

    columns_ddl = f"n_words long, hit_words array<int>, item_ids array<{_get_item_id_type(benchmark)}>"
    result_fn = partial(_ShardSearch.hits, window=_validate_window(window))
    return (
        _search_shards(docs, benchmark, result_fn, f"doc_id long, {columns_ddl}")
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            merge_arrays("hit_words"),
            merge_arrays("item_ids"),
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that match the benchmark, preserving all columns. Documents are not shuffled.

    Each row is checked on its text alone, regardless of its ID.
    """
    window = _validate_window(window)

    def is_clean(block_bc: Broadcast) -> Column:
        @F.arrow_udf("boolean")
        def has_no_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            block = _BenchmarkBlock(block_bc.value)
            for texts in batches:
                hit_counts = np.empty(len(texts), np.int64)
                for shard in iter_text_slices(texts):
                    hit_words, _ = _ShardSearch(texts[shard], block).quotations(window)
                    hit_counts[shard] = hit_words.value_lengths()
                yield pa.array(hit_counts == 0)

        return has_no_hits("text")

    for block_index, block_bc in enumerate(_blocks(benchmark)):
        # Checkpoint between blocks so that a task never holds more than one in memory.
        docs = (checkpoint(docs) if block_index else docs).filter(is_clean(block_bc))
    return docs


def _validate_window(window: int) -> int:
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    return window


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    result_fn: Callable[[_ShardSearch, pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Search each document shard for each benchmark block and union the ``result_fn`` outputs."""

    def search_partition(
        block_bc: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        block = _BenchmarkBlock(block_bc.value)
        for batch in batches:
            for shard in iter_text_slices(batch["text"]):
                yield result_fn(
                    _ShardSearch(batch["text"][shard], block), batch["doc_id"][shard]
                )

    texts_df = select_texts_with_id(docs)
    result_dfs = (
        map_partitions(texts_df, partial(search_partition, bc), schema)
        for bc in _blocks(benchmark)
    )
    return reduce(lambda acc, df: acc.union(df), result_dfs)


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Hash-partition the distinct benchmark items into size-bounded blocks and broadcast each."""
    items_df = benchmark.select("item_id", F.col("text").cast("string")).dropna(
        subset="text"
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / BENCHMARK_BLOCK_BYTES)
    for block_index in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            block_df.distinct().toArrow()
        )


def _get_item_id_type(benchmark: DataFrame) -> str:
    return benchmark.select("item_id").dtypes[0][1]
