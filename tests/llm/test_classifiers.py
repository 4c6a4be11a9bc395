"""Test the toxicity and quality classifiers on held-out texts. The insults are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.fitting import SampleLimits, draw_training_sample
from ebbwatch.llm.quality import (
    QualityModel,
    grade_documents,
    filter_by_quality,
    train_quality_model,
)
from ebbwatch.llm.toxicity import ToxicityModel, remove_toxic, train_toxicity_model
from ebbwatch.sources.tables import create_local_df
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
)

INSULTS = ["grumblewort", "snivelguts", "muckspout"]
MISSPELLED_INSULTS = ["GRUMBLEWORRT", "snivelgutz!", "mucksp0ut", "muckspouting"]
GRADES = [1, 2, 4, 5]


def labels(spark, records, label_col):
    return with_clashing_columns(
        create_local_df(spark, records, f"doc_id long, {label_col} int")
    )


def make_comment(seed, insults):
    """Return 60 random words, plus two insults for every fourth seed."""
    return " ".join(
        [
            random_text(seed, 60),
            *random.Random(seed).choices(insults, k=2 * (seed % 4 == 0)),
        ]
    )


def make_essay(seed):
    """Return random text in which lower grades have a higher share of corrupted words."""
    rng = random.Random(-seed)
    noise_rate = [0.6, 0.35, 0.15, 0.0][seed % 4]
    return " ".join(
        word + "###" * (rng.random() < noise_rate)
        for word in random_text(seed, 150, 300).split()
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = make_documents_df(
        spark, [(i, make_comment(i, INSULTS)) for i in range(400)] + [(400, None)]
    )
    label_rows = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (400, 0),
        (1, 7),
        (2, None),
        (None, 1),
    ]
    return train_toxicity_model(docs, labels(spark, label_rows, "toxic"))


@pytest.fixture(scope="module")
def quality(spark):
    docs = make_documents_df(
        spark, [(i, make_essay(i)) for i in range(600)] + [(600, None)]
    )
    ratings = [(i, GRADES[i % 4]) for i in range(601)] + [(1, None), (None, 3)]
    return train_quality_model(docs, labels(spark, ratings, "stars"), "stars")


def test_sample_respects_limits_and_weights_restore_class_proportions(spark):
    docs = make_documents_df(
        spark, [(i, "ten bytes.") for i in range(1_000)] * 2 + [(-1, "x" * 2_000)]
    )
    labels_df = labels(
        spark, [(i, int(i < 100)) for i in range(-1, 1_200)] + [(5, 0)], "toxic"
    )
    sample = draw_training_sample(
        docs, labels_df, "toxic", SampleLimits(rows=150, text_bytes=1_000)
    )
    assert len(sample.texts) == 100 and 30 < sample.labels.sum() < 70
    assert sample.weights @ sample.labels == pytest.approx(0.1)
    row_limited_sample = draw_training_sample(
        docs.repartition(3), labels_df, "toxic", SampleLimits(100, 1_999)
    )
    assert row_limited_sample.labels.tolist() == sample.labels.tolist()


@pytest.mark.parametrize(
    "insults", [INSULTS, MISSPELLED_INSULTS], ids=["as seen", "misspelt"]
)
def test_removes_held_out_toxic_texts_and_keeps_clean_texts(spark, toxicity, insults):
    docs = make_documents_df(
        spark, [(i, make_comment(i, insults)) for i in range(1_000, 1_400)]
    )
    filtered_df = remove_toxic(docs, toxicity)
    is_toxic = np.array([row.doc_id % 4 == 0 for row in filtered_df.collect()])
    assert filtered_df.columns == docs.columns
    assert (~is_toxic).sum() == 300 and is_toxic.sum() <= 10


def test_held_out_grades_are_accurate_and_tail_probabilities_are_monotonic(
    spark, quality
):
    assert quality.grades == GRADES and quality.thresholds == sorted(quality.thresholds)
    docs = make_documents_df(spark, [(i, make_essay(i)) for i in range(1_000, 1_200)])
    results = [
        np.array(grade_documents(docs, quality, min_grade).collect())
        for min_grade in range(1, 7)
    ]
    predicted_grades = results[0][:, 1]
    tail_probs = np.array([result[:, 2] for result in results])
    assert np.abs(predicted_grades - np.resize(GRADES, 200)).mean() < 0.25
    assert (
        (np.diff(tail_probs, axis=0) <= 0).all()
        and set(tail_probs[0]) == {1}
        and set(tail_probs[-1]) == {0}
    )
    np.testing.assert_allclose(tail_probs.sum(axis=0), predicted_grades)
    filtered_df = filter_by_quality(docs, quality, min_grade=4)
    expected_ids = {i for i in range(1_000, 1_200) if GRADES[i % 4] >= 4}
    misclassified_ids = expected_ids ^ {row.doc_id for row in filtered_df.collect()}
    assert filtered_df.columns == docs.columns and len(misclassified_ids) <= 6


def test_scores_use_full_text_and_are_independent_of_other_rows(
    spark, toxicity, quality
):
    long_text = random_text(1, 60_000)
    texts = [
        *BLANK_TEXTS,
        "x" * 100_000,
        long_text,
        long_text + " muckspout###" * 3_000,
        "a",
        "a",
        "a a",
    ]
    score_cols = [toxicity.score(), quality.expected_grade(quality.merit(spark))]
    scores, reversed_scores = (
        np.array(
            make_documents_df(spark, [(None, text) for text in ordered_texts])
            .select(*score_cols)
            .collect()
        )
        for ordered_texts in (texts, texts[::-1])
    )
    np.testing.assert_allclose(scores, reversed_scores[::-1])
    assert ((scores >= [0, 1]) & (scores <= [1, 5])).all()
    assert (scores[:3] == scores[0]).all() and scores[0, 0] < 0.5
    assert scores[4, 0] < 0.5 < scores[5, 0] and scores[5, 1] < scores[4, 1]


def test_reloaded_models_produce_identical_scores(spark, toxicity, quality, tmp_path):
    def collect_scores(toxicity, quality):
        docs = make_documents_df(
            spark, enumerate([make_comment(0, MISSPELLED_INSULTS), make_essay(1)])
        )
        return docs.select(
            toxicity.score(), quality.expected_grade(quality.merit(spark))
        ).collect()

    toxicity_path = f"{tmp_path}/toxicity.json"
    quality_path = f"{tmp_path}/quality.json"
    toxicity.save(spark, toxicity_path)
    quality.save(spark, quality_path)
    reloaded = ToxicityModel.load(spark, toxicity_path), QualityModel.load(
        spark, quality_path
    )
    assert collect_scores(*reloaded) == collect_scores(toxicity, quality)


@pytest.mark.parametrize(
    ("known", "score", "grade"), [([], 0.5, None), ([(1, 0)], 1 / 3, 0.0)]
)
def test_too_few_labels_produce_constant_predictions(spark, known, score, grade):
    docs = make_documents_df(spark, [(1, "a text")])
    empty_df = make_documents_df(spark, [])
    toxicity = train_toxicity_model(docs, labels(spark, known, "toxic"))
    assert docs.select(toxicity.score()).first()[0] == pytest.approx(score)
    quality = train_quality_model(docs, labels(spark, known, "quality"))
    assert grade_documents(docs, quality, min_grade=1).collect() == [(1, grade, grade)]
    assert filter_by_quality(docs, quality, min_grade=0).count() == 1
    assert grade_documents(empty_df, quality, 1).isEmpty()
    assert remove_toxic(empty_df, toxicity).isEmpty()


def test_training_handles_all_blank_texts(spark):
    docs = make_documents_df(spark, enumerate(BLANK_TEXTS))
    labels_df = labels(spark, [(0, 0), (1, 1)], "toxic")
    tail_prob = train_quality_model(docs, labels_df, "toxic").tail_probability(
        F.lit(0.0), min_grade=1
    )
    scores = docs.select(
        train_toxicity_model(docs, labels_df).score(), tail_prob
    ).first()
    assert tuple(scores) == pytest.approx((0.5, 0.5), abs=0.01)
