"""Extract the main text of web pages by removing content repeated across a host's pages.

The token streams of a host's pages are concatenated and indexed with a suffix array. Long
substrings that occur on many distinct pages are the site's template, and the blocks they cover are
removed. Remaining blocks whose markup identifies them as boilerplate are removed too, because user
comments and rotating adverts do not repeat, and a single-page host has no repeats at all.

A host too large for one suffix array is split into groups, whose counts are summed before any
threshold is applied. The extracted text does not depend on how the host is split.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    range_coverage_mask,
    factorize,
    distinct,
    list_sums,
    parent_indices,
    run_offsets,
)
from ebbwatch.llm.batches import Columns, Kernel, map_batches, map_groups, map_texts
from ebbwatch.llm.html_blocks import Block, parse_blocks
from ebbwatch.llm.suffix_array import sort_suffixes
from ebbwatch.llm.words import RollingHasher, WordSplitRule, WordBatch
from ebbwatch.operators.skew import fits_broadcast
from ebbwatch.sources.workspace import checkpoint

GROUP_BYTES = 2 * 1024 * 1024
TARGET_PAGES_PER_GROUP = 32
MAX_GROUP_BYTES = 16 * 1024 * 1024

_PAGE_OVERHEAD_BYTES = 200
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PARSED_PAGE_SCHEMA = "page_id long, url string, blocks string"
_DIGEST_SCHEMA = "host string, group long, digest binary"
_NGRAM_COUNT_SCHEMA = "host string, run long, pages long"
_RESULT_SCHEMA = "page_id long, url string, text string, n_repeated_blocks long, n_marked_blocks long"


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a block as boilerplate.

    A block is boilerplate if repeated n-grams of ``min_tokens`` tokens cover at least ``min_cover``
    of its words. An n-gram is repeated if it occurs on at least ``min_pages`` distinct pages and on
    ``min_share`` of its host's pages. Articles may quote or copy each other, so the stricter
    ``article_pages`` and ``article_share`` apply inside them.
    """

    min_tokens: int = 6
    min_cover: float = 0.8
    min_pages: int = 3
    min_share: float = 0.02
    article_pages: int = 5
    article_share: float = 0.8


DEFAULT_BOILERPLATE_RULE = BoilerplateRule()


class HostNgramCounts(NamedTuple):
    """A host's sorted n-gram hashes (``runs``), their page counts and its ``total`` page count."""

    runs: np.ndarray
    pages: np.ndarray
    total: int


def extract_main_text(
    pages: DataFrame, rule: BoilerplateRule = DEFAULT_BOILERPLATE_RULE
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row, with one block per line.

    ``n_repeated_blocks`` counts the blocks removed for repeating across the host, and
    ``n_marked_blocks`` those then removed based on their markup. Pages are parsed before the
    shuffle, so markup, scripts and styles are never shuffled. A large host is hash-partitioned into
    groups of bounded size, each with its own suffix array, but repeats are always counted over all
    pages of the host.

    Pages are never truncated, and a null or empty page produces empty text. Pages with identical
    blocks count once, so duplicates do not turn each other into boilerplate. A page whose ``url``
    is null or has no host is not compared with other pages. Rows with a null or duplicate id are
    processed normally. Other columns are ignored, and empty input returns no rows.
    """
    host = F.lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)
    ).alias("host")
    group_counts = pages.groupBy(host).agg(_group_count().alias("parts"))
    large_hosts = checkpoint(group_counts.filter(F.col("parts") > 1))
    raw_pages = pages.select("page_id", "url", F.col("html").alias("text"))
    parsed = map_texts(raw_pages, _parse_pages, _PARSED_PAGE_SCHEMA).select("*", host)
    joined = parsed.join(
        F.broadcast(large_hosts) if fits_broadcast(large_hosts) else large_hosts,
        "host",
        "left",
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "blocks"), F.coalesce("parts", F.lit(1)))
    is_split = (F.col("parts").isNotNull() & (F.col("host") != "")).alias("is_split")
    # Every pass reads all columns, so Spark reuses this shuffle and parses and stores pages once.
    grouped = joined.select(*parsed.columns, is_split, _group_key(salt)).repartition(
        "group"
    )
    counts = _count_ngrams_across_groups(grouped, large_hosts, rule)
    return _map_groups_with_extras(
        grouped, counts, partial(_extract_groups, rule), _RESULT_SCHEMA
    )


def find_boilerplate(
    pages: Sequence[Sequence[Block]],
    rule: BoilerplateRule,
    host_counts: HostNgramCounts | None = None,
) -> np.ndarray:
    """Return a mask of the blocks in these distinct pages that are covered by repeated n-grams.

    If the pages are a subset of their host, ``host_counts`` supplies the host-wide counts.
    """
    ngrams = _PageNgrams(pages, rule.min_tokens)
    tokens = ngrams.tokens
    page_counts, total = (
        (ngrams.look_up(host_counts), host_counts.total)
        if host_counts
        else (ngrams.count(), len(pages))
    )

    def is_covered(min_pages: int, min_share: float) -> np.ndarray:
        starts = np.flatnonzero(page_counts >= max(2, min_pages, min_share * total))
        in_repeat = range_coverage_mask(len(tokens), starts, starts + rule.min_tokens)
        in_repeat[tokens.offsets[:-1]] = in_repeat[tokens.offsets[1:] - 1] = False
        return list_sums(in_repeat, tokens.offsets) >= rule.min_cover * (
            tokens.counts - 2
        )

    return np.where(
        [block.in_article for page in pages for block in page],
        is_covered(rule.article_pages, rule.article_share),
        is_covered(rule.min_pages, rule.min_share),
    )


class _PageNgrams:
    """The n-grams of ``length`` tokens in a set of distinct pages, one starting at each token.

    A block's tokens are its opening tag, its words and its closing tag. The last token of each
    page acts as a unique sentinel, so that repeats never cross a page boundary.
    """

    def __init__(self, pages: Sequence[Sequence[Block]], length: int) -> None:
        tagged_texts = [
            f"<{block.tag}> {block.text} </{block.tag}>"
            for page in pages
            for block in page
        ]
        self.tokens = WordBatch(
            pa.array(tagged_texts, pa.large_string()), WordSplitRule()
        )
        self._length, self._page_count, self._hashes = (
            length,
            len(pages),
            self.tokens.hashes(),
        )
        block_counts = np.array([len(page) for page in pages])
        self._page_of = np.repeat(parent_indices(block_counts), self.tokens.counts)
        self._page_ends = run_offsets(self._page_of)[1:] - 1

    def count(self) -> np.ndarray:
        """Return how many of these pages contain each n-gram."""
        total = self._page_count
        symbols = factorize(self._hashes) + total
        symbols[self._page_ends] = self._page_of[self._page_ends]
        _, ranks = sort_suffixes(symbols, self._length)
        return np.bincount(distinct(ranks * total + self._page_of) // total)[ranks]

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and 64-bit hashes of n-grams that end before their page's last token."""
        ends = np.repeat(self._page_ends, np.diff(self._page_ends, prepend=-1))
        starts = np.flatnonzero(np.arange(len(ends)) + self._length <= ends)
        return starts, RollingHasher(self._hashes)(starts, self._length).view(np.int64)

    def look_up(self, host_counts: HostNgramCounts) -> np.ndarray:
        """Return each n-gram's host-wide page count, or 0 if it is not in ``host_counts``."""
        starts, hashes = self.hashed()
        is_matched = _is_in(hashes, host_counts.runs)
        page_counts = np.zeros(len(self.tokens), np.int64)
        page_counts[starts[is_matched]] = host_counts.pages[
            np.searchsorted(host_counts.runs, hashes[is_matched])
        ]
        return page_counts


def _count_ngrams_across_groups(
    grouped: DataFrame, large_hosts: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """Return the host-wide n-gram ``counts`` and distinct page ``total`` per ``group`` of a split host.

    The counts are exact and include every n-gram that can satisfy the rule. In the first pass, each
    group reports the n-grams that reach half the rule's share of its own pages. Unreported
    occurrences sum to less than half that share of the host, so a repeated n-gram must reach the
    other half in the reported counts. The second pass counts these candidates on every page; their
    number does not grow with the size of the host.
    """
    host_salts = large_hosts.select(
        "host", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    groups = host_salts.select("host", _group_key(F.col("part")))
    # Duplicate pages stay spread across groups, however many there are. Only one group counts them.
    digests = map_batches(grouped, _emit_page_digests, _DIGEST_SCHEMA)
    distinct_pages = digests.groupBy("host", "digest").agg(
        F.min("group").alias("group")
    )
    owned_digests = distinct_pages.groupBy("group").agg(
        F.collect_list("digest").alias("owned")
    )
    totals = distinct_pages.groupBy("host").agg(F.count("*").alias("total"))
    min_share = min(rule.min_share, rule.article_share)

    def sum_page_counts(extras: DataFrame) -> DataFrame:
        kernel = partial(_count_ngrams, rule.min_tokens, min_share / 2)
        partial_counts = _map_groups_with_extras(
            grouped, extras, kernel, _NGRAM_COUNT_SCHEMA
        )
        return partial_counts.groupBy("host", "run").agg(F.sum("pages").alias("pages"))

    min_pages = F.lit(max(2, min(rule.min_pages, rule.article_pages)))
    upper_bound = F.col("pages") + min_share / 2 * F.col("total")
    candidates = (
        sum_page_counts(owned_digests)
        .join(totals, "host")
        .filter(upper_bound >= F.greatest(min_pages, min_share * F.col("total")))
        .groupBy("host")
        .agg(F.collect_list("run").alias("candidates"))
    )
    counts = (
        sum_page_counts(
            groups.join(candidates, "host").join(owned_digests, "group").drop("host")
        )
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("run", "pages"))).alias("counts"))
    )
    return counts.join(totals, "host").join(groups, "host").drop("host")


def _map_groups_with_extras(
    grouped: DataFrame, extras: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Run ``kernel`` over whole groups, with ``extras`` joined onto the first row of each group."""
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("group"))
    keyed_extras = extras.withColumnRenamed("group", "for_group").hint("merge")
    join_condition = (F.col("group") == F.col("for_group")) & (F.col("place") == 1)
    joined = (
        grouped.withColumn("place", row_number)
        .join(keyed_extras, join_condition, "left")
        .drop("for_group")
    )
    return map_groups(joined, ["group", "place"], kernel, schema)


def _group_key(salt: Column) -> Column:
    return F.xxhash64("host", salt.cast("long")).alias("group")


def _group_count() -> Column:
    """Return the number of groups to split a host into, targeting ``GROUP_BYTES`` of HTML each.

    A template is only detectable across several pages, so groups of large pages grow until they
    average ``TARGET_PAGES_PER_GROUP`` pages or ``MAX_GROUP_BYTES``.
    """
    total_bytes = F.sum(
        F.coalesce(F.octet_length("html"), F.lit(0)).cast("long") + _PAGE_OVERHEAD_BYTES
    )
    target_groups = F.least(
        F.ceil(total_bytes / GROUP_BYTES),
        F.floor(F.count("*") / TARGET_PAGES_PER_GROUP),
    )
    return F.greatest(target_groups, F.ceil(total_bytes / MAX_GROUP_BYTES))


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Parse each page and serialise its blocks as one JSON string to avoid per-block Spark overhead."""
    blocks = (parse_blocks(html) for html in batch["text"].to_pylist())
    encode = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    yield batch["page_id"], batch["url"], list(map(encode, blocks))


def _decode_pages(pages: Iterable[str]) -> dict[str, list[Block]]:
    """Map each distinct JSON-encoded page to its decoded blocks."""
    return {
        page: [Block(*fields) for fields in json.loads(page)]
        for page in dict.fromkeys(pages)
    }


def _hash_page(page: str) -> bytes:
    return xxhash.xxh3_128_digest(page.encode())


def _is_in(hashes: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _iter_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(run_offsets(batch["group"].to_numpy()).tolist()):
        yield batch[start:end]


def _emit_page_digests(batch: pa.RecordBatch) -> Iterator[Columns]:
    split_rows = batch.filter(batch["is_split"])
    yield split_rows["host"], split_rows["group"], [
        _hash_page(page.as_py()) for page in split_rows["blocks"]
    ]


def _count_ngrams(
    length: int, min_share: float, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each group's n-gram page counts over the pages it owns.

    If there is a ``candidates`` column, only those n-grams are reported. Otherwise, those on at
    least ``min_share`` of the pages are reported.
    """
    for group in _iter_groups(batch):
        owned_digests = set(group["owned"][0].as_py() or ())
        pages = _decode_pages(
            page
            for page in group["blocks"].to_pylist()
            if owned_digests and _hash_page(page) in owned_digests
        )
        if not any(pages.values()):
            continue
        ngrams = _PageNgrams(list(pages.values()), length)
        starts, hashes = ngrams.hashed()
        page_counts = ngrams.count()[starts]
        if "candidates" in group.column_names:
            is_selected = _is_in(hashes, group["candidates"][0].values)
        else:
            is_selected = page_counts >= min_share * len(pages)
        unique_hashes, first_indices = np.unique(hashes[is_selected], return_index=True)
        yield pa.repeat(
            group["host"][0], len(unique_hashes)
        ), unique_hashes, page_counts[is_selected][first_indices]


def _extract_groups(rule: BoilerplateRule, batch: pa.RecordBatch) -> Iterator[Columns]:
    results = []
    for group in _iter_groups(batch):
        pages = group["blocks"].to_pylist()
        distinct_pages = _decode_pages(pages)
        repeated_flags = _flag_boilerplate_blocks(
            group, list(distinct_pages.values()), rule
        )
        extracted = {
            page: _build_main_text(blocks, repeated_flags)
            for page, blocks in distinct_pages.items()
        }
        results += [extracted[page] for page in pages]
    yield batch["page_id"], batch["url"], *map(list, zip(*results, strict=True))


def _flag_boilerplate_blocks(
    group: pa.RecordBatch, pages: Sequence[Sequence[Block]], rule: BoilerplateRule
) -> Iterator[bool]:
    """Return a boilerplate flag for each block. A split host without counts has no repeats."""
    if (counts := group["counts"][0]).is_valid and any(pages):
        ngram_hashes, page_counts = (
            field.to_numpy() for field in counts.values.flatten()
        )
        host_counts = HostNgramCounts(
            ngram_hashes, page_counts, group["total"][0].as_py()
        )
        return iter(find_boilerplate(pages, rule, host_counts).tolist())
    if group["host"][0].as_py() and not group["is_split"][0].as_py() and len(pages) > 1:
        return iter(find_boilerplate(pages, rule).tolist())
    return repeat(False)


def _build_main_text(
    page: Sequence[Block], repeated_flags: Iterator[bool]
) -> tuple[str, int, int]:
    unique_blocks = [block for block in page if not next(repeated_flags)]
    content_lines = [block.text for block in unique_blocks if not block.is_furniture]
    return (
        "\n".join(content_lines),
        len(page) - len(unique_blocks),
        len(unique_blocks) - len(content_lines),
    )
