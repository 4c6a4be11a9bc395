"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--work FOLDER]

Each stage consumes the full output of the previous one. Results are written as Parquet to shared
storage and read back, so losing an executor recomputes at most part of one stage. With a work
directory, an interrupted run resumes after its last completed stage.
"""

import argparse
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.decontamination import remove_contaminated
from ebbwatch.llm.jaccard_join import remove_near_duplicates
from ebbwatch.llm.jobs import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    load_training_labels,
)
from ebbwatch.llm.packing import pack_documents
from ebbwatch.llm.substring_dedup import remove_repeated_spans
from ebbwatch.llm.tokens import resolve_tokenizer_path
from ebbwatch.llm.toxicity import remove_toxic, train_toxicity_model
from ebbwatch.session import get_or_create_session
from ebbwatch.sources.tables import read_table
from ebbwatch.sources.workspace import unique_folder_path, get_or_create_staged_copy

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8_000_000

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to use a small Arrow batch size, unless the session already sets one.

    Each task holds several off-heap copies of a batch, and the default batch size is 64 MiB.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
            spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every document it flags."""
    return remove_toxic(
        docs,
        train_toxicity_model(docs, load_training_labels(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


@in_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return remove_near_duplicates(docs, shingle_words=5, threshold=0.8)


@in_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document, then recompute ``n_chars``."""
    deduped_df = remove_repeated_spans(docs, window=50)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or an entire shorter item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a sequence."""
    return pack_documents(
        docs, resolve_tokenizer_path(), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Pass the same ``work_dir``, located outside ``sf_dir``, to reuse completed stages. If any file
    in ``sf_dir`` has changed, all stages are recomputed. Nothing is overwritten or deleted.

    Null and blank texts are never treated as duplicates or as contaminated; each becomes a single
    end-of-document token. Long texts are not truncated. Rows with a null ID are never treated as
    duplicates, and rows that share an ID are not deduplicated against each other. Extra columns of
    any name pass through the first four stages. Empty input produces empty output.
    """

    def write_stage(stage: Stage, docs: DataFrame, path: str) -> None:
        stage(spark, docs, sf_dir).write.parquet(path)

    staging_dir = work_dir or unique_folder_path(spark, "corpus")
    source_path, docs = sf_dir, read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        write_fn = partial(write_stage, stage, docs)
        source_path = get_or_create_staged_copy(
            spark, source_path, f"{staging_dir}/{name}", write_fn, renew=True
        )
        docs = spark.read.parquet(source_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work", help="a folder for the stages' results; give it again to resume"
    )
    args = parser.parse_args()
    run(get_or_create_session(), args.tables, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
