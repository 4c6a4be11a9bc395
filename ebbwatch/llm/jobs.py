"""Jobs that run each corpus operator on its full input table with production settings.

Each job takes a Spark session and the data directory, and returns one row per document, page,
vector or chunk. Large operator outputs are replaced by a digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.decontamination import find_contamination
from ebbwatch.llm.embedding_dedup import cosine_join
from ebbwatch.llm.html_extraction import extract_main_text
from ebbwatch.llm.jaccard_join import jaccard_join
from ebbwatch.llm.packing import pack_documents
from ebbwatch.llm.quality import grade_documents, train_quality_model
from ebbwatch.llm.sharding import plan_shards, build_shard_manifest
from ebbwatch.llm.substring_dedup import strip_repeated_spans
from ebbwatch.llm.tokens import count_tokens, resolve_tokenizer_path
from ebbwatch.llm.toxicity import train_toxicity_model
from ebbwatch.sources.tables import read_table
from ebbwatch.sources.workspace import unique_folder_path

TOXICITY_THRESHOLD = 0.7
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and link count."""
    graph = jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words, threshold
    )
    return graph.clusters().select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path or resolve_tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, load_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_grades(
    spark: SparkSession, data_dir: str, min_grade: int = 1, min_probability: float = 0.5
) -> DataFrame:
    """Fit a quality model on the training labels, grade every document and flag those to keep."""
    docs = read_table(spark, data_dir, "documents")
    graded = grade_documents(
        docs,
        train_quality_model(docs, load_training_labels(spark, data_dir)),
        min_grade,
    )
    should_keep = F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    return graded.withColumns({"keep": should_keep, "held_out": is_held_out()})


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the removed blocks by reason."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_repeated_blocks",
        "n_marked_blocks",
    )


def virtual_slot_sharding(
    spark: SparkSession, data_dir: str, shards: int = 8, map_dir: str | None = None
) -> DataFrame:
    """Assign each document to a byte-balanced shard, with ``slot`` as its position in the shard.

    Pass the same ``map_dir`` again to rebalance a previous assignment.
    """
    docs = read_table(spark, data_dir, "documents")
    shard_map = plan_shards(
        docs, shards, map_dir or unique_folder_path(spark, "shard-map")
    )
    return build_shard_manifest(docs, shard_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(shard_map.version).alias("map_version"),
    )


def least_squares_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each chunk's sequence id and offset."""
    docs = read_table(spark, data_dir, "documents")
    resolved_path = tokenizer_path or resolve_tokenizer_path()
    return pack_documents(
        docs, resolved_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, keep_ids=False
    )


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster near-duplicate vectors per label, with link counts and a flag on the one to keep."""
    graph = cosine_join(
        read_table(spark, data_dir, "embeddings"), threshold, within="label"
    )
    return graph.clusters().withColumn("kept", F.col("vec_id") == F.col("component_id"))


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Count each document's words removed as repeated spans, and hash the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    deduplicated = strip_repeated_spans(
        read_table(spark, data_dir, "documents"), window
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


JOBS = (
    html_main_text,
    toxicity_scores,
    quality_grades,
    ngram_jaccard_join,
    embedding_near_dedup,
    substring_dedup,
    benchmark_decontamination,
    token_counts,
    least_squares_packing,
    virtual_slot_sharding,
)
