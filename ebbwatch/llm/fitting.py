"""Shared text classifier utilities: bounded sampling, sparse matrix products and an optimiser."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import list_sums, lengths_to_offsets, parent_indices, slices
from ebbwatch.llm.batches import select_texts_with_id
from ebbwatch.sources.workspace import checkpoint

MAX_CLASSES = 100
ENTRIES_PER_CHUNK = 500_000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size, in bytes, of a training sample."""

    rows: int = 10_000
    text_bytes: int = 16 * 1024 * 1024


DEFAULT_SAMPLE_LIMITS = SampleLimits()


class TrainingSample(NamedTuple):
    """Full texts and their labels. ``weights`` sum to 1 and restore the true class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> TrainingSample:
    """Collect a deterministic sample of labelled documents that oversamples rare classes.

    Null labels and ids are ignored, and null text is treated as empty. An id with several labels
    gets the highest one, and duplicate documents count once. Texts over the byte limit are skipped.
    """
    texts = (
        select_texts_with_id(docs)
        .fillna({"text": ""})
        .withColumn("text_hash", F.xxhash64("text"))
    )
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    join_keys = ["doc_id", "text_hash"]
    eligible = checkpoint(
        texts.select(*join_keys, F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= limits.text_bytes)
        .join(
            valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"
        )
        .distinct()
    )
    class_sizes = dict(eligible.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    if not class_sizes:
        return TrainingSample(
            pa.array([], pa.string()), np.empty(0, np.int32), np.empty(0)
        )

    class_size_map = F.map_from_arrays(
        F.lit(list(class_sizes)), F.lit([float(n) for n in class_sizes.values()])
    )
    sort_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) * class_size_map[F.col("label")]
    )
    sampled_keys = eligible.orderBy(sort_key, *join_keys).limit(limits.rows).toArrow()
    sampled_keys = sampled_keys.filter(
        sampled_keys["bytes"].to_numpy().cumsum() <= limits.text_bytes
    )
    keys_df = F.broadcast(docs.sparkSession.createDataFrame(sampled_keys))
    sample = (
        texts.join(keys_df, join_keys)
        .distinct()
        .toArrow()
        .sort_by([(key, "ascending") for key in join_keys])
    )

    sample_labels = sample["label"].to_numpy()
    classes, class_indices, counts = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    weights = (np.array([class_sizes[label] for label in classes]) / counts)[
        class_indices
    ]
    return TrainingSample(
        sample["text"].combine_chunks(), sample_labels, weights / weights.sum()
    )


class Bags:
    """A sparse bag-of-features matrix with ``width`` columns, stored row by row.

    ``features`` holds the column indices, ``sizes`` the number of entries in each row, and
    ``values`` the entry values, which default to 1.
    """

    def __init__(
        self,
        features: np.ndarray,
        sizes: np.ndarray,
        width: int,
        values: np.ndarray | float = 1.0,
    ) -> None:
        self.features = features
        self.sizes = sizes
        self.width = width
        self.values = np.broadcast_to(values, len(features))
        offsets = lengths_to_offsets(sizes)
        self._steps = [
            (
                rows,
                slice(offsets[rows.start], offsets[rows.stop]),
                lengths_to_offsets(sizes[rows]),
            )
            for rows in slices(sizes, ENTRIES_PER_CHUNK)
        ]

    def row_sums(self, feature_weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        sums = np.zeros(len(self.sizes))
        for rows, entries, offsets in self._steps:
            terms = feature_weights.take(self.features[entries]) * self.values[entries]
            sums[rows] = list_sums(terms, offsets)
        return sums

    def feature_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        sums = np.zeros(self.width)
        for rows, entries, _ in self._steps:
            terms = row_weights[rows].repeat(self.sizes[rows]) * self.values[entries]
            np.add.at(sums, self.features[entries], terms)
        return sums

    def keeping(self, feature_mask: np.ndarray) -> "Bags":
        """Return a matrix with only the features selected by ``feature_mask``, reindexed."""
        entry_mask = feature_mask[self.features]
        new_indices = feature_mask.cumsum(dtype=np.int32) - 1
        sizes = (
            Bags(self.features, self.sizes, self.width)
            .row_sums(feature_mask)
            .astype(np.int64)
        )
        return Bags(
            new_indices[self.features[entry_mask]],
            sizes,
            int(feature_mask.sum()),
            self.values[entry_mask],
        )

    def counted(self) -> "Bags":
        """Return a matrix with each row's features deduplicated and their counts as values."""
        features = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.float32)]
        sizes = np.zeros_like(self.sizes)
        for rows, entries, offsets in self._steps:
            flat_indices = (
                parent_indices(self.sizes[rows]) * self.width + self.features[entries]
            )
            flat_indices, chunk_counts = np.unique(flat_indices, return_counts=True)
            sizes[rows] = np.diff(
                np.searchsorted(flat_indices, np.arange(len(offsets)) * self.width)
            )
            features.append(
                (flat_indices - parent_indices(sizes[rows]) * self.width).astype(
                    np.int32
                )
            )
            counts.append(chunk_counts.astype(np.float32))
        return Bags(np.concatenate(features), sizes, self.width, np.concatenate(counts))


def minimise_with_adam(
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    parameters: Sequence[np.ndarray],
    num_steps: int,
    rate: float,
) -> None:
    """Minimise a loss with Adam and linear learning rate decay, updating ``parameters`` in place."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            parameters, gradient_fn(), moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow, including for infinite inputs."""
    return np.exp(-np.logaddexp(0, -values))
