"""A quality classifier: logistic regression on hashed word n-grams."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickledger.llm.batches import (
    flatten_binary_array,
    broadcast_model,
    mix_uint64,
    text_bytes,
    with_arrow_columns,
)
from tickledger.llm.documents import uniform, unique_column_name
from tickledger.llm.linear_models import LinearModel, SparseRows, Training, fit, sigmoid
from tickledger.operators.keyed import lookup

_SPACE, _WORD, _SYMBOL = range(3)
_BYTES = [bytes([byte]) for byte in range(256)]
_BYTE_CLASSES = np.array(
    [
        _SPACE if b.isspace() else _WORD if b.isalnum() or b >= b"\x80" else _SYMBOL
        for b in _BYTES
    ],
    "u1",
)
_LOWERCASE_TABLE = np.frombuffer(b"".join(_BYTES).lower(), np.uint8)
_PLACES = 32


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> LinearModel:
    """Train a classifier for `labels.quality` on a hash-based sample of at most `training.max_rows` labelled documents.

    Labels other than 0 and 1 are ignored, as are labels and documents with a null id. With no training examples, the
    model scores every text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int").alias("label")
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    # Sample by id before joining, so that only the sampled texts are shuffled.
    sample_fraction = training.max_rows / max(valid_labels.count(), 1)
    sampled_labels = valid_labels.filter(uniform("doc_id") < sample_fraction)
    label_counts = dict(sampled_labels.groupBy("label").count().collect())
    class_counts = [label_counts.get(0, 0), label_counts.get(1, 0)]
    examples = lookup(
        docs.select("doc_id", text_bytes().alias("bytes")),
        sampled_labels,
        ["doc_id"],
        spread_by="bytes",
    )
    return fit(
        examples, class_counts, class_counts, np.array([[0], [1]]), word_grams, training
    )


def score_quality(
    docs: DataFrame, model: LinearModel, *, name: str = "quality_score"
) -> DataFrame:
    """Add the probability of label 1, predicted from the text without a shuffle. Null text is scored as empty text."""
    model_broadcast = broadcast_model(docs, model)

    def score_batch(texts: pa.Array) -> tuple:
        return (
            sigmoid(
                model_broadcast.value.margins(
                    word_grams(texts, model_broadcast.value.bits)
                )[:, 0]
            ),
        )

    return with_arrow_columns(docs, score_batch, f"{name} double", text_bytes())


def drop_low_quality(
    docs: DataFrame, model: LinearModel, *, min_score: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that score at least `min_score`, leaving their columns unchanged."""
    score_column = unique_column_name(docs, "quality_score")
    return (
        score_quality(docs, model, name=score_column)
        .filter(col(score_column) >= min_score)
        .drop(score_column)
    )


def word_grams(texts: pa.Array, bits: int) -> SparseRows:
    """Extract hashed unigrams and bigrams of tokens and token shapes. A token is a word or a run of symbols.

    A shape encodes the character class, length, capitalization and whether the token repeats one of the previous two.
    Shape features generalize to unseen words.
    """
    data, offsets = flatten_binary_array(texts)
    byte_classes = _BYTE_CLASSES[data]
    lowercased = _LOWERCASE_TABLE[data]
    is_boundary = np.r_[True, byte_classes[1:] != byte_classes[:-1], True][
        : len(data) + 1
    ]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    starts, lengths = starts[:-1], np.diff(starts)

    byte_positions = (
        np.arange(len(data), dtype=np.int32)
        - np.repeat(starts.astype(np.int32), lengths)
    ) % _PLACES
    tabulation_table = mix_uint64(
        mix_uint64(np.arange(1, 256 * _PLACES + 1, dtype=np.uint64))
    )
    is_token = byte_classes[starts] != _SPACE
    token_hashes = np.add.reduceat(
        tabulation_table[byte_positions << 8 | lowercased], starts
    )[is_token]
    uppercase_counts = np.add.reduceat(data != lowercased, starts)[is_token]
    starts = starts[is_token]
    lengths = lengths[is_token]
    row_ids = np.repeat(np.arange(len(texts)), np.diff(starts.searchsorted(offsets)))

    is_repeat = np.zeros(len(token_hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (token_hashes[lag:] == token_hashes[:-lag]) & (
            row_ids[lag:] == row_ids[:-lag]
        )
    shape_features = (
        byte_classes[starts],
        is_repeat,
        uppercase_counts.clip(max=2),
        (lengths // 4).clip(max=7),
    )
    shapes = sum(
        feature.astype(np.uint64) << np.uint64(shift)
        for feature, shift in zip(shape_features, (0, 2, 3, 5))
    )
    same_row = row_ids[1:] == row_ids[:-1]
    ngrams = [(row_ids, token_hashes), (row_ids, shapes)]
    ngrams += [
        (row_ids[1:][same_row], (mix_uint64(tokens[:-1]) + tokens[1:])[same_row])
        for tokens in (token_hashes, shapes)
    ]
    return SparseRows.count(len(texts), bits, ngrams)
