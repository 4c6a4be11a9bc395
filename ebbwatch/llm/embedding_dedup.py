"""Find near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002) and exact cosines.

A random hyperplane separates two vectors with probability equal to their angle divided by pi.
Vectors on the same side of each of a few hyperplanes hash to the same bucket, and using several
hash tables makes it unlikely that a similar pair never collides. Every candidate pair is verified,
so there are no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    distinct,
    from_binary_array,
    from_list_array,
    list_sums,
    matrix_to_binary_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    slices,
)
from ebbwatch.llm.batches import Columns, map_batches, numbers
from ebbwatch.llm.pair_search import (
    Pairs,
    SimilarityGraph,
    group_exact_duplicates,
    find_candidates,
    assign_representatives_to_cells,
    verify_candidates,
)
from ebbwatch.sources.workspace import checkpoint

ROWS_PER_BUCKET = 64
MIN_BITS = 8
SKETCH_BITS = 256
COMPONENTS_PER_CHUNK = 500_000


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: ``count`` hash tables of ``bits`` sign bits each.

    Vectors that collide in a bucket are verified if the Hamming distance between their sketches,
    made of ``SKETCH_BITS`` additional sign bits, is at most ``max_distance``.
    """

    bits: int
    count: int
    max_distance: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_rows: int, threshold: float, recall: float, seed: int = 0
    ) -> "HashTables":
        """Choose enough bits to keep buckets small and enough tables for ``recall`` at ``threshold``.

        90% of the false-negative budget goes to the hash tables and 10% to the sketch filter.
        """
        mismatch_prob = max(math.acos(threshold) / math.pi, 1e-6)
        bits = max(MIN_BITS, (num_rows // ROWS_PER_BUCKET).bit_length())
        count = math.ceil(
            math.log(0.9 * (1 - recall)) / math.log1p(-((1 - mismatch_prob) ** bits))
        )
        distance_pmf = [
            math.comb(SKETCH_BITS, k)
            * mismatch_prob**k
            * (1 - mismatch_prob) ** (SKETCH_BITS - k)
            for k in range(SKETCH_BITS + 1)
        ]
        max_distance = int(
            np.searchsorted(np.cumsum(distance_pmf), 1 - 0.1 * (1 - recall))
        )
        return cls(bits, count, max_distance, seed)


def cosine_join(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
    seed: int = 0,
) -> SimilarityGraph:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall`` regardless of input size.
    More similar pairs are more likely to be found, and identical vectors always are. If ``within``
    is set, only rows with the same value in that column are compared.

    A row is never linked if its ``within`` value is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite component. Vectors of different dimensions are never
    linked. Rows with a null ``vec_id`` are dropped, and duplicate ids are deterministically reduced
    to one row, preferring a valid one. Other columns are ignored, and empty input returns an empty
    graph.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1], and the recall in (0, 1)")
    vectors = checkpoint(_prepare_vectors(embeddings, within))
    null_vector_salt = F.when(F.col("vector").isNull(), F.col("node"))
    digest_parts = (
        F.xxhash64(F.lit(i), "space", "vector", null_vector_salt) for i in range(2)
    )
    members = group_exact_duplicates(
        vectors.select("node", F.array(*digest_parts).alias("digest"))
    )

    valid_vectors = vectors.filter(F.col("vector").isNotNull())
    tables = HashTables.sized_for(valid_vectors.count(), threshold, recall, seed)

    @F.arrow_udf("long")
    def first_bucket(spaces: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(_hash_vectors(tables, spaces.to_numpy(), values)[0][:, 0])

    representatives = assign_representatives_to_cells(
        valid_vectors,
        members,
        first_bucket("space", "vector"),
        size_in_bytes=8 * F.size("vector"),
    )
    entries = map_batches(
        representatives,
        partial(_build_lsh_entries, tables),
        "bucket long, node long, cell long, earlier int, sketch binary",
    )
    candidates = find_candidates(
        checkpoint(entries), partial(_filter_by_sketch_distance, tables)
    )
    links = verify_candidates(
        candidates, representatives, partial(_compute_cosine_similarities, threshold)
    )
    return SimilarityGraph("vec_id", members, links)


def _prepare_vectors(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return each ``node``'s vector and a hash of its group and dimension, or nulls if invalid."""
    vector = F.col("embedding")
    group = F.col(within) if within else F.lit(0)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = group.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    item = F.struct(
        F.xxhash64(group, F.size(vector)).alias("space"), vector.alias("vector")
    )
    return (
        embeddings.filter(F.col("vec_id").isNotNull())
        .select(
            F.col("vec_id").cast("long").alias("node"),
            F.when(is_valid, item).alias("item"),
        )
        .groupBy("node")
        .agg(F.max("item").alias("item"))
        .select("node", "item.*")
    )


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, rescaled components and their offsets.

    Each vector is scaled by an exact power of two to avoid overflow and underflow when squaring.
    """
    values, offsets = from_list_array(vectors)
    values = values.astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, np.repeat(-exponents, np.diff(offsets))), offsets


def _hash_vectors(
    tables: HashTables, spaces: np.ndarray, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's bucket per table and its sketch. The seed determines the hyperplanes."""
    lengths = vectors.value_lengths().to_numpy()
    signs = np.empty((len(vectors), SKETCH_BITS + tables.count * tables.bits), bool)
    for length in distinct(lengths):
        normals = np.random.default_rng(tables.seed).standard_normal(
            (length, signs.shape[1])
        )
        indices = np.flatnonzero(lengths == length)
        for chunk in slices(lengths[indices] + signs.shape[1], COMPONENTS_PER_CHUNK):
            values, _ = _rescale_vectors(vectors.take(indices[chunk]))
            signs[indices[chunk]] = values.reshape(-1, length) @ normals > 0
    signs_by_table = signs[:, SKETCH_BITS:].reshape(
        len(signs), tables.count, tables.bits
    )
    codes = np.arange(tables.count)
    for bit in range(tables.bits):
        codes = 2 * codes + signs_by_table[:, :, bit]
    buckets = splitmix64(codes).view(np.int64) ^ spaces[:, None]
    return buckets, np.packbits(signs[:, :SKETCH_BITS], axis=1)


def _build_lsh_entries(tables: HashTables, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield one entry per vector and table. ``earlier`` encodes its bucket in the previous table."""
    nodes, cells, spaces = numbers(batch, "node", "cell", "space")
    buckets, sketches = _hash_vectors(tables, spaces, batch["vector"])
    prev_buckets = splitmix64(nodes)
    packed_sketches = matrix_to_binary_array(sketches)
    for table_buckets in buckets.T:
        yield table_buckets, nodes, cells, prev_buckets.astype(
            np.int32
        ), packed_sketches
        prev_buckets = table_buckets


def _filter_by_sketch_distance(
    tables: HashTables, entries: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> Pairs:
    prev_buckets = entries["earlier"].to_numpy()
    is_new_collision = prev_buckets[first] != prev_buckets[second]
    first = first[is_new_collision]
    second = second[is_new_collision]
    sketches = from_binary_array(entries["sketch"], np.uint64)[0].reshape(
        len(entries), -1
    )
    distances = np.bitwise_count(sketches[first] ^ sketches[second]).sum(axis=1)
    is_close = distances <= tables.max_distance
    return first[is_close], second[is_close]


def _compute_cosine_similarities(
    threshold: float, batch: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    values, offsets = _rescale_vectors(batch["vector"])
    squared_norms = list_sums(values * values, offsets)
    spaces = batch["space"].to_numpy()
    lengths = np.where(spaces[first] == spaces[second], np.diff(offsets)[first], 0)
    dot_products = np.empty(len(first))
    for chunk in slices(lengths, COMPONENTS_PER_CHUNK):
        left, right = (
            values[concat_ranges(offsets[rows[chunk]], lengths[chunk])]
            for rows in (first, second)
        )
        dot_products[chunk] = list_sums(
            left * right, lengths_to_offsets(lengths[chunk])
        )
    cosines = dot_products / np.sqrt(squared_norms[first] * squared_norms[second])
    return np.where(cosines >= threshold, cosines, np.nan)
