"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A linear model over hashed text features gives each document a latent score. Ordered thresholds
map that score to grades (McCullagh, 1980), so the probability of a given grade or higher is
``sigmoid(score - threshold)``, which never increases with the grade.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions import numbers
from ebbwatch.llm.arrays import (
    factorize,
    splitmix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from ebbwatch.llm.batches import score_texts, iter_text_slices
from ebbwatch.llm.fitting import (
    DEFAULT_SAMPLE_LIMITS,
    Bags,
    SampleLimits,
    draw_training_sample,
    minimise_with_adam,
    sigmoid,
)
from ebbwatch.llm.words import WordSplitRule, WordBatch
from ebbwatch.sources import files

NUM_HASH_BUCKETS = 2**18
LONG_WORD_BYTES = 16


def _classify_byte(code: int) -> int:
    """Map letters and digits to their character class, and other characters to themselves."""
    character = chr(code)
    if code > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_BYTE_CLASSES = np.array([_classify_byte(code) for code in range(256)])


@dataclass(frozen=True)
class QualityModel:
    """Feature ``weights``, ``grades`` in ascending order, and the ``thresholds`` between them."""

    weights: np.ndarray
    grades: list[int]
    thresholds: list[float]

    def merit(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the latent quality score of the full text."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        return score_texts(
            lambda texts: _extract_hashed_features(texts).row_sums(
                broadcast_weights.value
            ),
            text,
        )

    def tail_probability(self, score: Column, min_grade: int) -> Column:
        """Return the probability of a grade of at least ``min_grade``."""
        if not self.grades:
            return F.lit(None).cast("double")
        num_lower_grades = sum(grade < min_grade for grade in self.grades)
        if num_lower_grades in (0, len(self.grades)):
            return F.lit(float(num_lower_grades == 0))
        return numbers.sigmoid(score - self.thresholds[num_lower_grades - 1])

    def expected_grade(self, score: Column) -> Column:
        """Return the mean of the predicted grade distribution."""
        expected = F.lit(min(self.grades, default=None)).cast("double")
        for prev_grade, grade in pairwise(self.grades):
            expected += (grade - prev_grade) * self.tail_probability(score, grade)
        return expected

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        files.write_json(spark, path, vars(self) | {"weights": self.weights.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Read a model written by ``save``."""
        stored = files.read_json(spark, path)
        return cls(np.array(stored["weights"]), stored["grades"], stored["thresholds"])


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    weight_decay: float = 1e-5,
    steps: int = 120,
) -> QualityModel:
    """Train on the integer column ``grade_col`` of ``ratings``, sampling up to ``sample_limits``.

    The grades are the distinct labels in the sample. Edge-case rows are handled as in
    ``draw_training_sample``. With a single grade the model always predicts it, and with no grades
    every prediction is null.
    """
    sample = draw_training_sample(docs, ratings, grade_col, sample_limits)
    grades, grade_indices = np.unique(sample.labels, return_inverse=True)
    weights = np.zeros(NUM_HASH_BUCKETS)
    if len(grades) < 2:
        return QualityModel(weights, grades.tolist(), [])
    batches = [
        (rows, _extract_hashed_features(sample.texts[rows]))
        for rows in iter_text_slices(sample.texts)
    ]
    # Parameterise the thresholds as a first value plus log gaps so that they stay ordered.
    first_threshold = np.zeros(1)
    log_gaps = np.zeros(len(grades) - 2)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(first_threshold, np.exp(log_gaps)))

    def compute_gradients() -> list[np.ndarray]:
        scores = np.concatenate([bags.row_sums(weights) for _, bags in batches])
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        lower = cutpoints[grade_indices]
        upper = cutpoints[grade_indices + 1]
        gap_term = 1 / np.expm1(np.minimum(upper - lower, 500))
        grad_lower = sample.weights * (sigmoid(lower - scores) + gap_term)
        grad_upper = -sample.weights * (sigmoid(scores - upper) + gap_term)
        grad_thresholds = (
            np.bincount(grade_indices, grad_lower)[1:]
            + np.bincount(grade_indices, grad_upper)[:-1]
        )
        grad_increments = grad_thresholds[::-1].cumsum()[::-1]
        grad_weights = -sum(
            bags.feature_sums((grad_lower + grad_upper)[rows]) for rows, bags in batches
        )
        return [
            grad_weights + weight_decay * weights,
            grad_increments[:1],
            grad_increments[1:] * np.exp(log_gaps),
        ]

    minimise_with_adam(
        compute_gradients, [weights, first_threshold, log_gaps], steps, rate=0.3
    )
    return QualityModel(weights, grades.tolist(), compute_thresholds().tolist())


def grade_documents(docs: DataFrame, model: QualityModel, min_grade: int) -> DataFrame:
    """Return ``doc_id``, ``expected_grade`` and the ``tail_probability`` of ``min_grade`` per row.

    Each row is scored on its full text only, regardless of its id. Null text is treated as empty.
    Other columns are ignored, no shuffle is needed, and empty input returns no rows.
    """
    return docs.select("doc_id", model.merit(docs.sparkSession).alias("merit")).select(
        "doc_id",
        model.expected_grade(F.col("merit")).alias("expected_grade"),
        model.tail_probability(F.col("merit"), min_grade).alias("tail_probability"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Keep the rows whose probability of ``min_grade`` or higher is at least ``min_probability``.

    All columns are preserved. A model trained without any ratings keeps every row.
    """
    probability = model.tail_probability(model.merit(docs.sparkSession), min_grade)
    return docs.filter(F.coalesce(probability >= min_probability, F.lit(True)))


def _extract_hashed_features(texts: pa.Array) -> Bags:
    """Return each text's hashed features, weighted by the square root of their per-word frequency.

    Each word yields four features: its hash, its first and last character classes, its length, and
    a repetition pattern. The pattern encodes whether the word and the two before it are first
    occurrences in the text or repeat the preceding word, crossed with the bucketed text length.
    """
    words = WordBatch(texts, WordSplitRule())
    hashes = words.hashes()
    doc_indices = parent_indices(words.counts)
    first_class, last_class = (
        _BYTE_CLASSES[words.content[words.starts + offset]]
        for offset in (0, words.lengths - 1)
    )
    word_ids = factorize(hashes ^ splitmix64(doc_indices))
    repeat_flags = run_start_mask(np.maximum.accumulate(word_ids)) + 2 * run_start_mask(
        word_ids
    )
    positions = concat_ranges(0, words.counts)
    repeat_pattern = np.frexp(words.counts)[1][doc_indices]
    for lag in range(3):
        repeat_pattern = 4 * repeat_pattern + np.roll(repeat_flags, lag) * (
            positions >= lag
        )

    raw_features = (
        256 * first_class + last_class,
        np.minimum(words.lengths, LONG_WORD_BYTES),
        repeat_pattern,
    )
    feature_hashes = [
        splitmix64(len(raw_features) * feature + i)
        for i, feature in enumerate(raw_features)
    ]
    features = (
        np.column_stack([hashes, *feature_hashes]) & (NUM_HASH_BUCKETS - 1)
    ).astype(np.int32)
    bags = Bags(
        features.ravel(), features.shape[1] * words.counts, NUM_HASH_BUCKETS
    ).counted()
    frequencies = bags.values / words.counts.repeat(bags.sizes)
    return Bags(bags.features, bags.sizes, NUM_HASH_BUCKETS, np.sqrt(frequencies))
