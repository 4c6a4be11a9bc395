"""Test the corpus jobs and pipeline on the smallest datasets and on hand-crafted cases."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ebbwatch.jobs import main
from ebbwatch.llm import jobs
from ebbwatch.llm.tokens import resolve_tokenizer_path
from ebbwatch.sources.tables import read_table
from ebbwatch.sql_files import load_sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import CLASHING_NAMES, random_text
from tests.test_cluster_conditions import simulate_executor_loss


@pytest.fixture
def losing_executors(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)


@pytest.mark.usefixtures("losing_executors")
@pytest.mark.parametrize(
    "job",
    [
        jobs.ngram_jaccard_join,
        jobs.benchmark_decontamination,
        jobs.embedding_near_dedup,
        jobs.substring_dedup,
    ],
)
def test_jobs_match_reference_sql_despite_executor_loss(spark, small_dir, job):
    query = load_sql(job.__name__, [jobs.__package__])
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, query))


def test_token_counts_and_packed_chunks_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    docs = read_table(spark, small_dir, "documents").collect()
    counts = {doc.doc_id: len(tokenizer.encode(doc.text)) for doc in docs}
    actual = jobs.token_counts(spark, small_dir).drop("n_bytes").collect()
    assert sorted(actual) == [
        (doc_id, counts[doc_id], counts[doc_id] > 2_048) for doc_id in sorted(counts)
    ]
    chunks = jobs.least_squares_packing(spark, small_dir).toPandas()
    assert (chunks.groupby("doc_id").length.sum() - 1).to_dict() == counts
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 4_096 and sequence_lengths.mean() > 0.96 * 4_096


def test_main_text_matches_article_content(spark, medium_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "<[^>]*>", page_html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table(spark, medium_dir, "pages").collect()
    texts = {page.page_id: extract_article_text(page.html) for page in pages}
    result_df = jobs.html_main_text(spark, medium_dir).select(
        "page_id", "text", "n_chars"
    )
    assert sorted(result_df.collect()) == [
        (page_id, texts[page_id], len(texts[page_id])) for page_id in sorted(texts)
    ]


def test_sharding_produces_eight_size_balanced_shards(spark, medium_dir):
    shards = jobs.virtual_slot_sharding(spark, medium_dir).toPandas().groupby("shard")
    sizes = shards["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.005 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards.slot)


def test_job_runs_from_command_line(spark, small_dir, tmp_path):
    path_args = ["--data", small_dir, "--output", str(tmp_path)]
    main(["virtual_slot_sharding", *path_args, "--shards", "3"], jobs.JOBS)
    assert (
        spark.read.parquet(f"{tmp_path}/result").select("shard").distinct().count() == 3
    )


@pytest.mark.parametrize(
    ("job", "is_right"),
    [
        (jobs.toxicity_scores, "predicted = toxic"),
        (jobs.quality_grades, "keep = (quality = 1)"),
    ],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, medium_dir, tmp_path, job, is_right
):
    labels = read_table(spark, medium_dir, "labels")
    flip_mask = jobs.is_held_out().cast("int")
    flipped_cols = {
        name: F.col(name).bitwiseXOR(flip_mask) for name in ("quality", "toxic")
    }
    labels.withColumns(flipped_cols).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    held_out_df = job(spark, str(tmp_path)).where("held_out").join(labels, "doc_id")
    assert held_out_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] > 0.95


def write_corpus(data_dir, records, toxic_labels, benchmark_items):
    def make_table(**columns):
        id_column, *value_columns = columns.items()
        return pa.table(
            {id_column[0]: pa.array(id_column[1], pa.int64()), **dict(value_columns)}
        )

    clashing_columns = {
        name: pa.array([name] * len(records), pa.string()) for name in CLASHING_NAMES
    }
    tables = {
        "documents": make_table(
            doc_id=[doc_id for doc_id, _ in records],
            text=pa.array([text for _, text in records], pa.string()),
            n_chars=pa.array([0] * len(records), pa.int64()),
            **clashing_columns,
        ),
        "labels": make_table(
            doc_id=list(toxic_labels), toxic=pa.array(toxic_labels.values(), pa.int32())
        ),
        "benchmark": make_table(
            item_id=range(len(benchmark_items)),
            text=pa.array(benchmark_items, pa.string()),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_removes_injected_content_and_packs_remaining_text(spark, tmp_path):
    clean = [(i, random_text(i, 200)) for i in range(60)]
    # The insult is made up for the test.
    toxic = [(i, random_text(i, 100) + " muckspout" * 3) for i in range(100, 130)]
    benchmark_item = random_text(200, 20)
    unique_text = random_text(201, 100)
    injected = [
        (200, clean[0][1]),
        (201, clean[1][1] + " one more"),
        (202, f"{unique_text}\n{' '.join(clean[2][1].split()[20:80])}"),
        (203, f"{random_text(203, 50)} {benchmark_item}"),
    ]
    edge_cases = [
        (300, None),
        (301, ""),
        (302, random_text(302, 9_000)),
        clean[3],
        (None, clean[4][1]),
    ]
    toxic_labels = {i: int(i >= 100) for i, _ in clean[:40] + toxic[:20]}
    data_dir = write_corpus(
        tmp_path,
        clean + toxic + injected + edge_cases,
        toxic_labels,
        [benchmark_item, None],
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = []
    for doc_id, text in [*clean, (202, unique_text), *edge_cases]:
        token_ids = [*tokenizer.encode(text or "").ids, 2]
        expected += [
            (doc_id, start, token_ids[start : start + 4_096])
            for start in range(0, len(token_ids), 4_096)
        ]
    chunks = (
        corpus_pipeline.run(spark, data_dir).select("doc_id", "start", "ids").collect()
    )
    assert sorted(map(tuple, chunks), key=str) == sorted(expected, key=str)


def test_pipeline_resumes_after_failure_unless_inputs_changed(
    spark, tmp_path, monkeypatch
):
    stage_calls = []

    def make_filter_stage(doc_id):
        def stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            filtered_df = docs.where(docs["doc_id"] != doc_id)
            return (
                filtered_df.selectExpr("raise_error('stopped') = 1")
                if stage_calls == [1, 2]
                else filtered_df
            )

        return f"without_{doc_id}", stage

    def run_and_get_ids():
        chunks_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/work")
        return sorted(row.doc_id for row in chunks_df.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(1), make_filter_stage(2)]
    )
    (tables_dir := tmp_path / "tables").mkdir()
    data_dir = write_corpus(tables_dir, [(1, "a"), (2, "b"), (3, "c")], {}, [])
    with pytest.raises(Exception, match="stopped"):
        run_and_get_ids()
    assert run_and_get_ids() == run_and_get_ids() == [3] and stage_calls == [1, 2, 2]
    write_corpus(tables_dir, [(2, "b"), (3, "c"), (4, "d"), (5, "e")], {}, [])
    assert run_and_get_ids() == [3, 4, 5] and stage_calls == [1, 2, 2, 1, 2]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).collect() == []
    )
