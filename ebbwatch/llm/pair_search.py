"""Shared stages of a similarity self-join: deduplicate, filter within buckets, verify, cluster.

No stage materializes one row per pair. Buckets of any size are split into bounded tiles, where the
filters run in NumPy. Candidates are shuffled as one adjacency list per item. For verification,
items are partitioned into bounded cells that co-locate similar items. An item's payload is shuffled
once to each cell pair in which it has candidates, regardless of how many it has.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    distinct,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices,
    run_start_mask,
    to_list_array,
)
from ebbwatch.llm.batches import Columns, map_batches, map_groups, numbers
from ebbwatch.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from ebbwatch.llm.salting import with_group_aggregates
from ebbwatch.sources.workspace import checkpoint

BLOCK_ROWS = 1_000
CELL_BYTES = 4 * 1024 * 1024
PAIRS_PER_CHUNK = 200_000

LINK_SCHEMA = (
    "node long, copies long, partners array<long>, partner_copies array<long>, "
    "similarities array<double>"
)

Pairs = tuple[np.ndarray, np.ndarray]
# Both callbacks take a batch and the row indices of pairs in it. A filter returns the pairs that
# pass. A measure returns their similarities, with NaN for pairs below the threshold.
PairFilter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Pairs]
PairMeasure = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityGraph:
    """The result of a similarity join, with exact duplicates collapsed.

    Items in a duplicate group are all linked to each other and have the same other neighbors.
    ``members`` holds each item's ``node``, its group's smallest node as ``representative``, and the
    group size as ``copies``. ``links`` holds the representatives' adjacency lists, each link once.
    """

    id_column: str
    members: DataFrame
    links: DataFrame

    def pairs(self) -> DataFrame:
        """Return one row per linked pair of representatives, with ``left_id < right_id``."""
        edges = self.links.select(
            "node", F.inline(F.arrays_zip("partners", "similarities"))
        )
        return edges.select("partners", "node", "similarities").toDF(
            "left_id", "right_id", "similarity"
        )

    def clusters(self) -> DataFrame:
        """Return one row per item, with its degree (``n_links``) and ``component_id``."""
        components = connected_components(
            map_batches(self.links, _emit_spanning_edges, EDGE_SCHEMA)
        )
        degrees = map_batches(
            self.links, _compute_weighted_degrees, "node long, degree long"
        )
        group_stats = checkpoint(
            degrees.unionByName(components, allowMissingColumns=True)
            .groupBy(F.col("node").alias("representative"))
            .agg(F.sum("degree").alias("degree"), F.min("component").alias("component"))
        )
        passthrough_columns = self.members.drop(
            "node", "representative", "copies"
        ).columns
        return self.members.join(group_stats, "representative", "left").select(
            F.col("node").alias(self.id_column),
            *passthrough_columns,
            (F.col("copies") - 1 + F.coalesce("degree", F.lit(0))).alias("n_links"),
            F.coalesce("component", "representative").alias("component_id"),
        )


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Replace each node's ``digest`` with its duplicate group's ``representative`` and ``copies``."""
    aggregates = F.min("node").alias("representative"), F.count("*").alias("copies")
    return checkpoint(
        with_group_aggregates(items, "digest", "node", *aggregates).drop("digest")
    )


def assign_representatives_to_cells(
    payloads: DataFrame, members: DataFrame, locality: Column, size_in_bytes: Column
) -> DataFrame:
    """Filter ``payloads`` to the representatives, and add their ``copies`` and ``cell``.

    A cell holds a bounded subset of the items with the same ``locality``, which can be any
    locality-sensitive hash. It affects only the cost of verification, never the result.
    """
    representatives = members.filter(F.col("node") == F.col("representative"))
    load = F.greatest(size_in_bytes / CELL_BYTES, F.lit(1 / BLOCK_ROWS))
    node_loads = checkpoint(
        payloads.select("node", locality.alias("locality"), load.alias("load")).join(
            representatives.select("node", "copies"), "node"
        )
    )
    with_block_counts = with_group_aggregates(
        node_loads, "locality", "node", F.ceil(F.sum("load")).alias("blocks")
    )
    cells = with_block_counts.select(
        "node", "copies", F.xxhash64("locality", _block()).alias("cell")
    )
    return checkpoint(payloads.join(cells, "node"))


def find_candidates(entries: DataFrame, keep: PairFilter) -> DataFrame:
    """Self-join ``entries`` on ``bucket`` and return the pairs that pass the ``keep`` filter.

    Entries must also have their item's ``node`` and ``cell``. The result has one row per cell pair
    (``tile``) and ``node`` needed in it. Each pair appears once, in the ``partners`` of its larger
    node, even if it was found in several buckets.
    """
    with_bucket_sizes = with_group_aggregates(
        entries, "bucket", "node", F.count("*").alias("rows"), having=F.col("rows") > 1
    )
    own_block = F.col("own_block")
    other_block = F.col("other_block")
    tiled = (
        with_bucket_sizes.withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS))
        .withColumn("own_block", _block())
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            *entries.drop("bucket").columns,
            F.xxhash64(
                "bucket",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ).alias("tile"),
            F.signum(own_block - other_block).cast("byte").alias("side"),
        )
    )
    candidates = map_groups(
        tiled,
        ["tile", "side"],
        partial(_filter_tiles, keep),
        "tile long, node long, partners array<long>",
    )
    partners = F.array_distinct(F.flatten(F.collect_list("partners")))
    return candidates.groupBy("tile", "node").agg(partners.alias("partners"))


def verify_candidates(
    candidates: DataFrame, representatives: DataFrame, measure: PairMeasure
) -> DataFrame:
    """Score each candidate pair once, and return those meeting the threshold as ``LINK_SCHEMA`` rows."""
    with_payloads = candidates.join(representatives.drop("cell"), "node")
    return checkpoint(
        map_groups(
            with_payloads,
            ["tile", "node"],
            partial(_verify_tiles, measure),
            LINK_SCHEMA,
        )
    )


def _block() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("blocks"))


def _filter_tiles(keep: PairFilter, batch: pa.RecordBatch) -> Iterator[Columns]:
    nodes, cells = numbers(batch, "node", "cell")
    for pairs in _iter_tile_pairs(*numbers(batch, "tile", "side")):
        first, second = keep(batch, *pairs)
        not_self_pair = nodes[first] != nodes[second]
        first = first[not_self_pair]
        second = second[not_self_pair]
        yield _group_candidate_pairs(
            cells[first] + cells[second], nodes[first], nodes[second]
        )


def _iter_tile_pairs(tiles: np.ndarray, sides: np.ndarray) -> Iterator[Pairs]:
    """Yield row index pairs per tile: side 0 is self-joined, and side -1 is crossed with side 1."""
    tile_offsets = run_offsets(tiles)
    side_offsets = run_offsets(tiles, sides)
    tile_end = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    side_start = np.repeat(side_offsets[:-1], np.diff(side_offsets))
    side_end = np.repeat(side_offsets[1:], np.diff(side_offsets))
    starts = np.where(sides == 0, np.arange(len(tiles)) + 1, side_start[tile_end - 1])
    is_cross_join = (sides < 0) & (sides[tile_end - 1] > 0)
    counts = np.select(
        [sides == 0, is_cross_join], [side_end - starts, tile_end - starts]
    )
    for rows in slices(counts, PAIRS_PER_CHUNK):
        yield rows.start + parent_indices(counts[rows]), concat_ranges(
            starts[rows], counts[rows]
        )


def _group_candidate_pairs(
    tiles: np.ndarray, first: np.ndarray, second: np.ndarray
) -> Columns:
    """Group pairs by tile and larger node. Nodes that are never the larger get an empty list."""
    smaller = np.minimum(first, second)
    tiles = np.tile(tiles, 2)
    nodes = np.concatenate([np.maximum(first, second), smaller])
    order = np.lexsort((nodes, tiles))
    group_offsets = run_offsets(tiles[order], nodes[order])
    is_larger = order < len(smaller)
    key_rows = order[group_offsets[:-1]]
    partners = to_list_array(
        smaller[order[is_larger]], lengths_to_offsets(is_larger)[group_offsets]
    )
    return tiles[key_rows], nodes[key_rows], partners


def _verify_tiles(measure: PairMeasure, batch: pa.RecordBatch) -> Iterator[Columns]:
    tiles, nodes, copies = numbers(batch, "tile", "node", "copies")
    distinct_nodes = distinct(nodes)
    tile_base = run_start_mask(tiles).cumsum() * len(distinct_nodes)
    row_keys = tile_base + np.searchsorted(distinct_nodes, nodes)
    for rows in _slice_by_partner_count(batch):
        partners, offsets = from_list_array(batch["partners"][rows])
        first = rows.start + parent_indices(np.diff(offsets))
        second = np.searchsorted(
            row_keys, tile_base[first] + np.searchsorted(distinct_nodes, partners)
        )
        similarities = measure(batch, first, second)
        meets_threshold = ~np.isnan(similarities)
        first, second, similarities = (
            first[meets_threshold],
            second[meets_threshold],
            similarities[meets_threshold],
        )
        list_offsets = run_offsets(first)
        key_rows = first[list_offsets[:-1]]
        list_columns = (
            to_list_array(values, list_offsets)
            for values in (nodes[second], copies[second], similarities)
        )
        yield nodes[key_rows], copies[key_rows], *list_columns


def _slice_by_partner_count(batch: pa.RecordBatch) -> Iterator[slice]:
    return slices(batch["partners"].value_lengths().to_numpy(), PAIRS_PER_CHUNK)


def _emit_spanning_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
    for rows in _slice_by_partner_count(batch):
        partners, offsets = from_list_array(batch["partners"][rows])
        yield contract_edges(
            np.repeat(batch["node"][rows].to_numpy(), np.diff(offsets)), partners
        )


def _compute_weighted_degrees(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compute each node's degree within this batch, weighting each neighbor by its ``copies``."""
    for rows in _slice_by_partner_count(batch):
        links = batch[rows]
        partners, offsets = from_list_array(links["partners"])
        partner_copies, _ = from_list_array(links["partner_copies"])
        nodes, copies = (
            np.repeat(values, np.diff(offsets))
            for values in numbers(links, "node", "copies")
        )
        distinct_nodes, endpoint_indices = np.unique(
            np.concatenate([nodes, partners]), return_inverse=True
        )
        yield distinct_nodes, np.bincount(
            endpoint_indices, np.concatenate([partner_copies, copies])
        ).astype(np.int64)
