"""A fastText-style toxicity classifier, based on Joulin et al. and Bojanowski et al. (2017).

Each text is represented by the mean embedding of its words and their character n-grams, which a
linear softmax layer maps to a probability. The embeddings and softmax are trained jointly. Subwords
generalise to unseen misspellings and inflections, which share most n-grams with known words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    factorize,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    slices,
    to_binary_array,
)
from ebbwatch.llm.batches import score_texts, iter_text_slices
from ebbwatch.llm.fitting import (
    DEFAULT_SAMPLE_LIMITS,
    ENTRIES_PER_CHUNK,
    Bags,
    SampleLimits,
    draw_training_sample,
    minimise_with_adam,
    sigmoid,
)
from ebbwatch.llm.words import NOT_ALPHANUMERIC, WordSplitRule, WordBatch, hash_bytes
from ebbwatch.sources import files

WORD_RULE = WordSplitRule(NOT_ALPHANUMERIC, fold_case=True)
NGRAM_LENGTHS = (3, 4, 5, 6)
NUM_HASH_BUCKETS = 2**20

_CLASS_SIGNS = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Only a few percent of the words in a toxic text carry signal, so common n-grams dominate a
    plain mean. Each embedding therefore has its own learning rate multiplier, based on the ratio
    of its n-gram's class frequencies, smoothed by ``prior_count`` and at most ``top_pace``. Only
    the ``vectors`` most discriminative n-grams get an embedding; the rest stay at zero.
    """

    dimensions: int = 8
    vectors: int = 20_000
    prior_count: float = 30.0
    top_pace: float = 100.0
    weight_decay: float = 1e-5
    steps: int = 80
    rate: float = 0.3
    seed: int = 0


DEFAULT_SETTINGS = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` of selected hash ``buckets``, plus softmax ``weights`` and ``biases``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Texts without words use only the biases.

        Mean pooling and the output layer are linear, so each embedding is projected once up front.
        """
        log_odds = self.embeddings @ self.weights @ _CLASS_SIGNS
        bias = self.biases @ _CLASS_SIGNS
        return score_texts(
            partial(_predict_probabilities, self.buckets, log_odds, bias), text
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        files.write_json(
            spark, path, {name: param.tolist() for name, param in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Read a model written by ``save``."""
        params = {
            name: np.array(param)
            for name, param in files.read_json(spark, path).items()
        }
        embeddings = params["embeddings"].reshape(-1, len(params["weights"]))
        return cls(
            params["buckets"].astype(np.int64),
            embeddings,
            params["weights"],
            params["biases"],
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    settings: ToxicitySettings = DEFAULT_SETTINGS,
) -> ToxicityModel:
    """Train a classifier for ``labels.toxic`` on a sample of texts bounded by ``limits``.

    Classes are weighted equally. Labels other than 0 and 1 are ignored, and irregular rows are
    handled as in ``draw_training_sample``. If either class has no examples, the model predicts the
    smoothed toxic rate for every text, which is 0.5 for an empty sample.
    """
    sample = draw_training_sample(
        docs, labels.filter(F.col("toxic").isin(0, 1)), "toxic", limits
    )
    class_sizes = np.bincount(sample.labels, minlength=2)
    weights = np.random.default_rng(settings.seed).normal(
        0, 0.3, (settings.dimensions, 2)
    )
    if not class_sizes.all():
        empty_embedding_table = np.empty(0, np.int64), np.empty(
            (0, settings.dimensions)
        )
        return ToxicityModel(*empty_embedding_table, weights, np.log1p(class_sizes))

    words, subwords = _build_subword_bags(sample.texts)
    bag_sizes = np.maximum(words.row_sums(subwords.sizes), 1)
    bucket_rates = _compute_bucket_learning_rates(
        words, subwords, sample.labels, settings
    )
    buckets = np.flatnonzero(bucket_rates)
    subwords, bucket_rates = subwords.keeping(bucket_rates > 0), bucket_rates[buckets]
    raw_embeddings = np.zeros((len(buckets), settings.dimensions))
    biases = np.zeros(2)

    def compute_gradients() -> list[np.ndarray]:
        projection = weights @ _CLASS_SIGNS
        logit_sums = words.row_sums(
            subwords.row_sums(bucket_rates * (raw_embeddings @ projection))
        )
        errors = sigmoid(logit_sums / bag_sizes + biases @ _CLASS_SIGNS) - sample.labels
        errors /= 2 * class_sizes[sample.labels]
        bucket_grads = bucket_rates * subwords.feature_sums(
            words.feature_sums(errors / bag_sizes)
        )
        return [
            np.outer(bucket_grads, projection) + settings.weight_decay * raw_embeddings,
            np.outer(bucket_grads @ raw_embeddings, _CLASS_SIGNS)
            + settings.weight_decay * weights,
            errors.sum() * _CLASS_SIGNS,
        ]

    minimise_with_adam(
        compute_gradients,
        [raw_embeddings, weights, biases],
        settings.steps,
        settings.rate,
    )
    return ToxicityModel(
        buckets, bucket_rates[:, None] * raw_embeddings, weights, biases
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows scoring below ``threshold``, preserving all columns. Requires no shuffle.

    Each row is scored on its full text, regardless of its id. Null text is treated as empty.
    """
    return docs.filter(model.score() < threshold)


def _build_word_bags(texts: pa.Array) -> tuple[Bags, pa.Array]:
    """Return a bag of word ids per text, and the vocabulary of space-terminated words."""
    word_ids, counts, vocabularies = [], [], []
    for chunk in iter_text_slices(texts):
        words = WordBatch(texts[chunk], WORD_RULE)
        local_ids = factorize(words.hashes())
        unique_indices = np.empty(local_ids.max(initial=-1) + 1, np.int64)
        unique_indices[local_ids] = np.arange(len(words))
        word_ids.append(local_ids + sum(map(len, vocabularies)))
        counts.append(words.counts)
        vocabularies.append(to_binary_array(*words.spelled(unique_indices)))
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    features = merged.indices.to_numpy()[np.concatenate(word_ids)]
    return (
        Bags(features, np.concatenate(counts), len(merged.dictionary)),
        merged.dictionary,
    )


def _build_subword_bags(texts: pa.Array) -> tuple[Bags, Bags]:
    """Return a bag of word ids per text, and a bag of hash buckets per vocabulary word.

    Each word is padded with a space on both sides, then hashed both whole and as byte n-grams.
    """
    words, vocabulary = _build_word_bags(texts)
    word_bytes, offsets = from_binary_array(vocabulary, np.uint8)
    word_bytes = np.insert(word_bytes, 0, ord(" "))
    padded_lengths = np.diff(offsets) + 1

    widths = np.column_stack(
        [np.tile(NGRAM_LENGTHS, (len(padded_lengths), 1)), padded_lengths]
    )
    ngram_counts = np.maximum(padded_lengths[:, None] - widths + 1, 0)
    bag_sizes = ngram_counts.sum(axis=1)
    bag_offsets = lengths_to_offsets(bag_sizes)
    buckets = np.empty(bag_sizes.sum(), np.int32)
    for chunk in slices(bag_sizes, ENTRIES_PER_CHUNK):
        chunk_counts = ngram_counts[chunk].ravel()
        starts = concat_ranges(offsets[chunk].repeat(widths.shape[1]), chunk_counts)
        hashes = hash_bytes(
            word_bytes, starts, widths[chunk].ravel().repeat(chunk_counts)
        )
        buckets[bag_offsets[chunk.start] : bag_offsets[chunk.stop]] = hashes & (
            NUM_HASH_BUCKETS - 1
        )
    return words, Bags(buckets, bag_sizes, NUM_HASH_BUCKETS)


def _compute_bucket_learning_rates(
    words: Bags, subwords: Bags, labels: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Return per-bucket rates from the cubed class log-ratio, counting each word once per text."""
    word_counts = words.counted()
    presence = Bags(word_counts.features, word_counts.sizes, word_counts.width)
    counts = np.array(
        [
            subwords.feature_sums(presence.feature_sums(labels == label))
            for label in (0, 1)
        ]
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    clean_freq, toxic_freq = counts * (totals.sum() / totals) + settings.prior_count
    abs_log_ratio = np.abs(np.log(toxic_freq / clean_freq)) * counts.any(axis=0)
    abs_log_ratio[np.argsort(abs_log_ratio, stable=True)[: -settings.vectors]] = 0
    return settings.top_pace * (abs_log_ratio / (abs_log_ratio.max() or 1)) ** 3


def _predict_probabilities(
    buckets: np.ndarray, log_odds: np.ndarray, bias: float, texts: pa.Array
) -> np.ndarray:
    bucket_log_odds = np.zeros(NUM_HASH_BUCKETS, np.float32)
    bucket_log_odds[buckets] = log_odds
    words, subwords = _build_subword_bags(texts)
    logit_sums = words.row_sums(subwords.row_sums(bucket_log_odds))
    return sigmoid(logit_sums / np.maximum(words.row_sums(subwords.sizes), 1) + bias)
