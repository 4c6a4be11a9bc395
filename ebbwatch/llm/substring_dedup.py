"""Deduplicate substrings across documents by compacting a de Bruijn graph.

Every window of k words is an edge from its first k-1 words to its last k-1, and every document is
a walk over those edges. The steps are:

1. Prefilter. A window can recur in another document only if its minimizer does, so only those
   windows enter the graph. This excludes most of a corpus with no false negatives.
2. Count. Group identical windows into one edge, with its occurrence count and first coordinate.
3. Compact. Join each node's incoming and outgoing edges to find the junctions. Two junctions bound
   a nonbranching path, which every walk that enters it follows to the end.
4. Verify. Locate each path in the documents and compare the words there by digest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    range_coverage_mask,
    from_binary_array,
    list_sums,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from ebbwatch.llm.batches import (
    Columns,
    select_texts_with_id,
    map_partitions,
    map_texts,
    iter_text_slices,
)
from ebbwatch.llm.salting import salted_join, salt_bitmask, with_group_aggregates
from ebbwatch.llm.words import WHITESPACE, RollingHasher, WordSplitRule, WordBatch
from ebbwatch.sources.workspace import checkpoint

WORD_RULE = WordSplitRule()
MINIMIZER_LENGTH_RATIO = 0.4

# A coordinate is a global word index across documents. Each partition gets a range of 2**40.
_COORDINATE_BITS = 40
_NO_SUCCESSOR = 0
_MINIMIZER_RUN_SCHEMA = "minimizer long, doc_id long, start int, length int"
_EDGE_OCCURRENCE_SCHEMA = (
    "edge long, successor long, doc_id long, start long, origin long"
)


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find spans of at least ``window`` words that also occur in a document with a smaller id.

    Columns: ``doc_id``, ``text_hash``, ``start`` and ``length`` in words, and ``source_doc_id`` and
    ``source_start`` for the first occurrence. Spans may overlap. Together they cover exactly the
    words of all windows that also occur in an earlier document.

    Words are split on ASCII whitespace and compared without normalisation. Texts are never
    truncated; null texts and those shorter than a window have no spans. Repeats are ignored within
    a document and between rows with the same ``doc_id``, which ``text_hash`` distinguishes. Rows
    with a null id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    candidates = _find_candidate_spans(select_texts_with_id(docs), window)
    occurrences = map_partitions(
        candidates, partial(_walk, window), _EDGE_OCCURRENCE_SCHEMA
    )
    paths = checkpoint(
        _compact_paths(checkpoint(_find_repeated_edges(occurrences)), window)
    )
    path_matches = salted_join(
        occurrences.select("edge", "doc_id", "start"), paths, "edge", "doc_id"
    )
    return _verify_spans(
        candidates.drop("spans").join(
            path_matches.groupBy("doc_id").agg(_collect_spans()), "doc_id"
        )
    )


def strip_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return ``doc_id``, ``text`` without repeated spans, ``n_words`` and ``n_removed`` per row.

    Each word is removed with the whitespace after it, and modified texts are right-trimmed. Other
    texts, including nulls, are unchanged. The ``row`` column is a struct of the full input row.
    """

    @F.arrow_udf("text string, n_words long, n_removed long")
    def strip_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _strip_spans(texts[chunk], spans[chunk])
                for chunk in iter_text_slices(texts)
            ]
        )

    join_keys = ["doc_id", "text_hash"]
    spans = checkpoint(
        find_repeated_spans(docs, window).groupBy(*join_keys).agg(_collect_spans())
    )
    keyed_docs = docs.select("doc_id", _text_hash(), F.struct("*").alias("row"))
    # Mark the UDF nondeterministic, or a filter on the counts would make Spark evaluate it twice.
    nondeterministic_strip = strip_udf.asNondeterministic()
    result = keyed_docs.join(spans, join_keys, "left").withColumn(
        "cut", nondeterministic_strip("row.text", "spans")
    )
    text = F.coalesce("cut.text", "row.text").alias("text")
    return result.select("doc_id", text, "cut.n_words", "cut.n_removed", "row")


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated spans, keeping all columns and dropping documents that lose every word."""
    should_keep = F.col("n_removed") < F.greatest("n_words", F.lit(1))
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return (
        strip_repeated_spans(docs, window)
        .filter(should_keep)
        .select(updated_row)
        .select("row.*")
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _collect_spans() -> Column:
    """Collect a document's distinct ``spans``. The set's size is bounded by its word count."""
    return F.collect_set(F.struct("start", "length")).alias("spans")


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the documents that may share a window, with the ``spans`` where those windows start.

    Rows are partitioned and sorted by their lowest shared minimizer. This co-locates duplicates,
    so their edges are combined map-side before the shuffle.
    """
    runs = checkpoint(
        map_texts(
            texts, partial(_compute_minimizer_runs, window), _MINIMIZER_RUN_SCHEMA
        )
    )
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    shared_runs = with_group_aggregates(
        runs, "minimizer", "doc_id", is_shared, having=F.col("is_shared")
    )
    spans_by_doc = checkpoint(
        shared_runs.groupBy("doc_id").agg(
            _collect_spans(), F.min("minimizer").alias("lowest")
        )
    )
    candidates = texts.join(spans_by_doc, "doc_id")
    clustered = (
        candidates.hint("rebalance", "lowest")
        .sortWithinPartitions("lowest")
        .drop("lowest")
    )
    return checkpoint(clustered.withColumn("partition", F.spark_partition_id()))


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return the edges that occur in more than one document.

    ``continues`` is true if every occurrence is followed by the same edge.
    """
    has_same_successor = (F.min("successor") == F.max("successor")) & (
        F.min("successor") != _NO_SUCCESSOR
    )
    edges = occurrences.groupBy("edge").agg(
        F.count("*").alias("walks"),
        F.min("origin").alias("origin"),
        F.min(F.col("origin") + F.col("start")).alias("coordinate"),
        (F.min("origin") < F.max("origin")).alias("is_repeated"),
        has_same_successor.alias("continues"),
        salt_bitmask("doc_id"),
    )
    return edges.filter("is_repeated").drop("is_repeated")


def _compact_paths(edges: DataFrame, window: int) -> DataFrame:
    """Return each maximal nonbranching path as its first ``edge`` and its ``length`` in words.

    A path continues through a node if all walks on an incoming edge take the same outgoing edge,
    and no other walk uses that edge. The first occurrences of the two edges are then adjacent, so
    the node's coordinate can serve as the join key. This keeps the join one-to-one even for hot
    nodes, and makes a path's endpoints consecutive among the junctions of one document.
    """
    node = F.col("coordinate")
    incoming = edges.select(
        "origin",
        (node + 1).alias("node"),
        F.when(F.col("continues"), F.col("walks")).alias("flow"),
    )
    outgoing = edges.select("origin", node.alias("node"), "edge", "walks", "salts")
    junctions = incoming.join(outgoing, ["origin", "node"], "full").filter(
        F.col("walks").isNull() | ~F.col("flow").eqNullSafe(F.col("walks"))
    )
    num_edges = F.lead("node").over(
        Window.partitionBy("origin").orderBy("node")
    ) - F.col("node")
    paths = junctions.select("edge", "salts", (num_edges + window - 1).alias("length"))
    return paths.filter(F.col("edge").isNotNull())


def _verify_spans(candidates: DataFrame) -> DataFrame:
    """Hash each span's words and keep the spans whose digest first occurs in an earlier document."""
    spans = map_texts(
        candidates.select("doc_id", "text", _text_hash(), "spans"),
        _hash_spans,
        "doc_id long, text_hash long, start long, length long, digest binary",
    )
    source = F.struct(
        F.col("doc_id").alias("source_doc_id"), F.col("start").alias("source_start")
    )
    with_source = with_group_aggregates(
        checkpoint(spans), "digest", "doc_id", F.min(source).alias("source")
    )
    duplicates = with_source.filter(F.col("doc_id") > F.col("source.source_doc_id"))
    return duplicates.select("doc_id", "text_hash", "start", "length", "source.*")


def _compute_minimizer_runs(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield runs of consecutive windows with the same minimizer (a window's lowest n-gram hash)."""
    words = WordBatch(batch["text"], WORD_RULE)
    ngram_size = math.ceil(MINIMIZER_LENGTH_RATIO * window)
    min_hashes = splitmix64(
        RollingHasher(words.hashes())(
            np.arange(len(words) - ngram_size + 1), ngram_size
        )
    )
    ngrams_covered = 1
    ngrams_per_window = window - ngram_size + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        ngrams_covered = ngrams_covered + step

    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    doc_indices = parent_indices(window_counts)
    run_bounds = run_offsets(min_hashes[starts], doc_indices)
    run_starts = starts[run_bounds[:-1]]
    run_docs = doc_indices[run_bounds[:-1]]
    minimizers = min_hashes[run_starts].view(np.int64)
    doc_ids = batch["doc_id"].take(run_docs)
    yield minimizers, doc_ids, run_starts - words.offsets[run_docs], np.diff(run_bounds)


def _walk(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each candidate window's ``edge``, its ``successor`` and its document's ``origin``."""
    next_coordinate = 0
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            candidates = batch[chunk]
            words = WordBatch(candidates["text"], WORD_RULE)
            _, span_starts, span_ends = _spans_to_word_ranges(
                words, candidates["spans"], margin=window - 1
            )
            positions = np.flatnonzero(
                range_coverage_mask(len(words), span_starts, span_ends)
            )
            doc_indices = parent_indices(words.counts)[positions]
            edges = splitmix64(RollingHasher(words.hashes())(positions, window)).view(
                np.int64
            )
            has_successor = (np.roll(positions, -1) == positions + 1) & (
                np.roll(doc_indices, -1) == doc_indices
            )
            successors = np.where(has_successor, np.roll(edges, -1), _NO_SUCCESSOR)

            origins = next_coordinate + lengths_to_offsets(words.counts + 1)
            next_coordinate = origins[-1]
            origins += candidates["partition"][0].as_py() << _COORDINATE_BITS
            doc_ids = candidates["doc_id"].take(doc_indices)
            starts = positions - words.offsets[doc_indices]
            yield edges, successors, doc_ids, starts, origins[doc_indices]


def _spans_to_word_ranges(
    words: WordBatch, spans: pa.Array, margin: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row and word index range, clipped ``margin`` words before its text ends."""
    rows = parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    offsets = words.offsets[rows]
    limits = np.maximum(words.counts[rows] - margin, 0)
    return (
        rows,
        offsets + np.minimum(starts, limits),
        offsets + np.minimum(starts + lengths, limits),
    )


def _hash_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = WordBatch(batch["text"], WORD_RULE)
    rows, span_starts, span_ends = _spans_to_word_ranges(words, batch["spans"])
    in_bounds = (
        span_ends - span_starts == batch["spans"].flatten().field("length").to_numpy()
    )
    rows = rows[in_bounds]
    span_starts = span_starts[in_bounds]
    span_ends = span_ends[in_bounds]
    word_bytes, offsets = words.spelled()
    byte_ranges = zip(
        offsets[span_starts].tolist(), offsets[span_ends].tolist(), strict=True
    )
    digests = [
        xxhash.xxh3_128_digest(word_bytes[start:end]) for start, end in byte_ranges
    ]
    key_columns = batch["doc_id"].take(rows), batch["text_hash"].take(rows)
    yield *key_columns, span_starts - words.offsets[
        rows
    ], span_ends - span_starts, digests


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Return each stripped text (null if unchanged) with its total and removed word counts."""
    words = WordBatch(texts, WORD_RULE)
    _, span_starts, span_ends = _spans_to_word_ranges(words, spans)
    is_removed = range_coverage_mask(len(words), span_starts, span_ends)
    removed_indices = np.flatnonzero(is_removed)
    removed_counts = list_sums(is_removed, words.offsets)
    rows = parent_indices(removed_counts)

    raw_bytes, text_offsets = from_binary_array(texts, np.uint8)
    next_starts = np.append(words.starts, len(words.content))[removed_indices + 1]
    lengths = (
        np.minimum(next_starts, words.text_starts[rows + 1] - 1)
        - words.starts[removed_indices]
    )
    remaining_bytes = np.delete(
        raw_bytes, concat_ranges(words.starts[removed_indices] - rows, lengths)
    )
    stripped = to_binary_array(
        remaining_bytes,
        text_offsets - lengths_to_offsets(lengths)[lengths_to_offsets(removed_counts)],
    ).view(pa.string())
    modified_texts = pc.if_else(
        removed_counts > 0, pc.ascii_rtrim(stripped, WHITESPACE), None
    )
    return pa.StructArray.from_arrays(
        [modified_texts, words.counts, removed_counts], ["text", "n_words", "n_removed"]
    )
