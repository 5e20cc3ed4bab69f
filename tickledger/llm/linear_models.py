"""Logistic regression on hashed features, trained on executors with FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, pmod, xxhash64

from tickledger.errors import ConfigurationError
from tickledger.llm.batches import map_batches, run_starts, mix_uint64
from tickledger.llm.documents import uniform

_ROWS_PER_LEARNER = 2500
_MAX_LEARNERS = 16
# The intercept is learned as a small constant feature, since it would otherwise fluctuate with every example.
_INTERCEPT_VALUE = np.float32(0.1)


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors in CSR format: row `i` is the slice `offsets[i]:offsets[i + 1]` of `buckets` and `values`."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, num_rows: int, bits: int, ngrams: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> SparseRows:
        """Build feature vectors from arrays of row indices and hashes.

        Each value is the square root of its bucket's relative frequency, so rows have unit L2 norm.
        """
        key_type = np.uint32 if num_rows << bits < 1 << 32 else np.uint64
        keys = [
            row_ids.astype(key_type) << key_type(bits)
            | (mix_uint64(hashes) >> np.uint64(64 - bits)).astype(key_type)
            for row_ids, hashes in ngrams
        ]
        keys = np.sort(np.concatenate(keys))
        starts = run_starts(keys)
        counts = np.diff(np.r_[starts, len(keys)])
        distinct = keys[starts].astype(np.int64)
        row_ids = distinct >> bits
        values = np.sqrt(
            counts / np.bincount(row_ids, counts)[row_ids], dtype=np.float32
        )
        return cls(
            row_ids.searchsorted(np.arange(num_rows + 1)),
            (distinct & (1 << bits) - 1).astype(np.int32),
            values,
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            np.split(self.buckets, self.offsets[1:-1]),
            np.split(self.values, self.offsets[1:-1]),
        )


@dataclass(frozen=True)
class LinearModel:
    """Binary classifiers over the same features.

    `weights` has one row per classifier, with the intercept last. `accuracy` holds the training accuracy per class
    and classifier, with each prediction scored before the update for that example.
    """

    weights: np.ndarray
    accuracy: np.ndarray

    @property
    def bits(self) -> int:
        """The number of bits in a feature's bucket index."""
        return self.weights.shape[1].bit_length() - 1

    def margins(self, features: SparseRows) -> np.ndarray:
        """Compute the log-odds for every row and classifier using sparse dot products."""
        margins = np.tile(
            self.weights[:, -1].astype(np.float64), (len(features.offsets) - 1, 1)
        )
        non_empty = np.flatnonzero(np.diff(features.offsets))
        for column, weights in enumerate(self.weights):
            products = weights.take(features.buckets) * features.values
            margins[non_empty, column] += np.add.reduceat(
                products, features.offsets[non_empty], dtype=np.float64
            )
        return margins


@dataclass(frozen=True)
class Training:
    """Hyperparameters for training on at most `max_rows` examples with `2 ** bits` feature buckets."""

    max_rows: int = 20_000
    bits: int = 18
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.005
    l2: float = 0.01

    def __post_init__(self) -> None:
        if self.max_rows < 1 or self.epochs < 1 or not 1 <= self.bits <= 24:
            raise ConfigurationError(
                "Training needs at least one row and one epoch, and 1 to 24 bits"
            )

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Return the FTRL weights that minimise the regularised, linearised loss so far. L1 zeroes small weights."""
        thresholded = grad_sums - grad_sums.clip(-self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit(
    examples: DataFrame,
    class_counts: Sequence[int],
    quotas: Sequence[float],
    targets: np.ndarray,
    featurize: Callable[[pa.Array, int], SparseRows],
    training: Training,
) -> LinearModel:
    """Train one classifier per column of `targets`, which holds the binary target for each class.

    `examples` has `doc_id`, `bytes` and a zero-based `label`, and `class_counts` gives its row count per class. Each
    class is sampled by hash down to roughly its quota, and the sample is deduplicated. Up to sixteen tasks each train
    on one partition of the sample. Their weights are collected and averaged; the examples stay on the executors.
    """
    sample_sizes = np.minimum(class_counts, quotas)
    num_learners = int(
        np.clip(sample_sizes.sum() // _ROWS_PER_LEARNER, 1, _MAX_LEARNERS)
    )
    rates = lit((sample_sizes / np.maximum(class_counts, 1)).tolist())
    sample = examples.withColumn("draw", xxhash64("doc_id", "bytes")).filter(
        uniform("draw") < get(rates, "label")
    )
    partition_id = pmod("draw", num_learners).cast("int")
    partitioned = (
        sample.distinct()
        .repartitionById(num_learners, partition_id)
        .sortWithinPartitions("draw", "label")
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        labelled = (
            example
            for batch in batches
            for example in zip(
                featurize(batch["bytes"], training.bits), batch["label"].to_pylist()
            )
        )
        if partition_examples := list(
            islice(labelled, training.max_rows // num_learners)
        ):
            yield tuple(
                [result.tobytes()]
                for result in _train_ftrl(partition_examples, targets, training)
            )

    local_models = map_batches(
        partitioned, train_partition, "weights binary, right binary, seen binary"
    ).collect()
    weights = np.zeros(((1 << training.bits) + 1, targets.shape[1]), np.float32)
    num_correct = np.ones(targets.shape)
    num_seen = np.full(len(targets), 2.0)
    for local_model in local_models:
        weights += np.frombuffer(local_model.weights, np.float32).reshape(
            weights.shape
        ) / len(local_models)
        num_correct += np.frombuffer(local_model.right).reshape(num_correct.shape)
        num_seen += np.frombuffer(local_model.seen)
    return LinearModel(np.ascontiguousarray(weights.T), num_correct / num_seen[:, None])


def _train_ftrl(
    examples: list, targets: np.ndarray, training: Training
) -> tuple[np.ndarray, ...]:
    """Run FTRL-Proximal and return the weights and per-class counts of correct predictions and examples seen."""
    intercept_index = 1 << training.bits
    grad_sums, sq_grad_sums = np.zeros(
        (2, intercept_index + 1, targets.shape[1]), np.float32
    )
    num_correct = np.zeros(targets.shape)
    num_seen = np.zeros(len(targets))
    targets = targets.astype(np.float32)
    rng = np.random.default_rng(0)
    for index in np.concatenate(
        [rng.permutation(len(examples)) for _ in range(training.epochs)]
    ):
        (buckets, values), label = examples[index]
        buckets = np.append(buckets, intercept_index)
        values = np.append(values, _INTERCEPT_VALUE)
        grad_sum = grad_sums[buckets]
        sq_sum = sq_grad_sums[buckets]
        weights = training.weights(grad_sum, sq_sum)
        error = sigmoid(values @ weights) - targets[label]
        gradient = np.outer(values, error)
        sq_grad_sums[buckets] = new_sq_sum = sq_sum + gradient**2
        grad_sums[buckets] = (
            grad_sum
            + gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(sq_sum)) / training.alpha * weights
        )
        num_correct[label] += np.abs(error) < 0.5
        num_seen[label] += 1
    weights = training.weights(grad_sums, sq_grad_sums)
    weights[intercept_index] *= _INTERCEPT_VALUE
    return weights, num_correct, num_seen
