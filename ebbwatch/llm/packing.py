"""Pack tokenized documents into fixed-length sequences with little padding.

Only a histogram of chunk sizes is collected to the driver. The plan built from it maps rank ranges
within each size to ranges of sequences, so each chunk's sequence is derived from its rank.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from ebbwatch.llm.batches import Columns, map_texts
from ebbwatch.llm.packing_plan import PackingStrategy, plan_packing
from ebbwatch.llm.tokens import broadcast_tokenizer
from ebbwatch.operators.ranking import POSITION_COL, with_position
from ebbwatch.sources.workspace import checkpoint

_CHUNK_METADATA_COLUMNS = ("doc_id", "start", "length")
_CHUNK_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    depth: int = 3,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize, chunk and pack, adding ``sequence_id`` and ``offset`` to ``chunk_documents`` rows."""
    chunks = chunk_documents(docs, tokenizer_path, end_id, window, keep_ids)
    return pack_chunks(chunks, window, depth)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows and a final chunk.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32`` of the little-endian 32-bit token ids,
    ``doc_tokens`` and, if ``keep_ids`` is set, ``ids``. A document that fits in a window is never
    split. A null or empty text yields one chunk containing ``end_id``. Rows with a null or
    duplicate id are chunked normally. Other columns are ignored, and empty input yields no chunks.
    """
    if window < 1:
        raise ValueError(f"a window must hold at least one token, got {window}")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = tokenizer.encoder().ids(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<i4")
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // window)
        rows = parent_indices(chunk_counts)
        starts = concat_ranges(0, chunk_counts) * window
        lengths = np.minimum(doc_tokens[rows] - starts, window)
        chunk_offsets = lengths_to_offsets(lengths)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(chunk_offsets.tolist())
        ]
        columns = (
            batch["doc_id"].take(rows),
            starts,
            lengths,
            checksums,
            doc_tokens[rows],
        )
        yield (*columns, to_list_array(ids, chunk_offsets)) if keep_ids else columns

    schema = f"{_CHUNK_SCHEMA}, ids array<int>" if keep_ids else _CHUNK_SCHEMA
    return map_texts(docs.select("doc_id", "text"), chunk_batch, schema)


def pack_chunks(chunks: DataFrame, window: int = 4096, depth: int = 3) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Chunks need a ``doc_id``, a ``start`` and a ``length`` from 1 to ``window``; other lengths raise
    ``ValueError``. The solver uses strategies of up to ``depth`` chunks, and leftover chunks are
    packed with no depth limit. Chunks of equal size are assigned in order of id and start, and
    duplicates are each placed separately. Extra columns are passed through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced.
    """
    if depth < 1:
        raise ValueError(f"a recipe needs room for at least one piece, got {depth}")
    length = F.col("length")
    size = F.when(length.between(1, window), F.ceil(length)).otherwise(0)
    payload = chunks.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("number")
    sized_chunks = checkpoint(
        payload.select(row_id, size.alias("size"), F.struct("*").alias("piece"))
    )

    histogram = np.zeros(window + 1, np.int64)
    for chunk_size, count in sized_chunks.groupBy("size").count().collect():
        histogram[chunk_size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")

    # Rank only the narrow metadata rows, so the rest of the payload is shuffled just once.
    metadata = checkpoint(
        sized_chunks.select(
            "number", "size", *(f"piece.{name}" for name in _CHUNK_METADATA_COLUMNS)
        )
    )
    assigned = with_position(
        metadata, ["size"], [*_CHUNK_METADATA_COLUMNS, "number"]
    ).withColumn(
        "sequence_id", _assign_sequence_id(plan_packing(histogram, depth), histogram)
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), POSITION_COL
    )
    placements = assigned.withColumn("offset", F.sum(length).over(window_spec) - length)
    return sized_chunks.join(placements, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return ``input_ids`` padded to ``window`` and the chunk ``lengths`` per ``sequence_id``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = F.flatten("pieces.ids")
    padded = F.concat(ids, F.array_repeat(F.lit(pad_id), window - F.size(ids)))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            padded.alias("input_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _assign_sequence_id(
    plan: Counter[PackingStrategy], histogram: np.ndarray
) -> Column:
    """Compute a chunk's sequence id from its ``size`` and its rank among chunks of that size.

    Each size in a strategy takes a run of consecutive chunks, which are distributed round-robin
    across that strategy's sequences.
    """
    strategies = sorted(plan)
    sequence_offsets = lengths_to_offsets(
        np.array([plan[strategy] for strategy in strategies], np.int64)
    )
    runs = sorted(
        (size, sequence_offsets[i], plan[strategy], multiplicity)
        for i, strategy in enumerate(strategies)
        for size, multiplicity in Counter(strategy).items()
    )
    _, first_sequence_ids, repeats, multiplicities = (
        np.array(runs, np.int64).reshape(-1, 4).T
    )
    run_starts = lengths_to_offsets(repeats * multiplicities)
    size_starts = lengths_to_offsets(histogram)

    @F.arrow_udf("long")
    def lookup_sequence_id(sizes: pa.Array, positions: pa.Array) -> pa.Array:
        ranks = size_starts[sizes.to_numpy()] + positions.to_numpy()
        run_ids = np.searchsorted(run_starts, ranks, "right") - 1
        return pa.array(
            first_sequence_ids[run_ids]
            + (ranks - run_starts[run_ids]) % repeats[run_ids]
        )

    return lookup_sequence_id("size", POSITION_COL)
