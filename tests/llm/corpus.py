"""Helpers and small tables for the corpus tests. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.sources.tables import create_local_df

# Column names that the operators use internally, plus some that need escaping in Spark.
CLASHING_NAMES = (
    "node",
    "block",
    "row",
    "spans",
    "start",
    "length",
    "size",
    "label",
    "score",
    "merit",
    "host",
    "group",
    "salt",
    "digest",
    "text_hash",
    "n_words",
    "n_tokens",
    "piece",
    "odd.name",
    "od`d",
)
BLANK_TEXTS = [None, "", " \t\r\n"]


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate ``num_words`` random words, with lengths that cover every hashing code path."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        f"{'wé' * (word_id % 5 or word_id % 17)}{word_id}" for word_id in word_ids
    )


def tokenize(
    text: str | None, pattern: str = r"[^ \t-\r]+", fold: bool = False
) -> list[str]:
    """Return the matches of ``pattern``, lowercasing ASCII letters first if ``fold`` is set."""
    lowercased = (text or "").encode().lower().decode()
    return re.findall(pattern, lowercased if fold else text or "")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_NAMES`` that ``df`` does not have."""
    extra_cols = (
        F.lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_cols)


def make_documents_df(spark: SparkSession, records) -> DataFrame:
    """Create a two-partition DataFrame from (id, text) pairs, with extra clashing columns."""
    df = create_local_df(spark, records, "doc_id long, text string")
    return with_clashing_columns(df.coalesce(2))


def clusters(nodes, edges) -> dict[int, tuple[int, int]]:
    """Return each node's degree and the smallest node in its connected component, using BFS."""
    neighbours = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(neighbours):
        queue = [root]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = root
                queue += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in neighbours}
