"""Language identification using error-correcting output codes.

Every language has a codeword, and one binary classifier on byte n-grams predicts each of its bits. Loss-weighted
decoding (Escalera et al., 2010) then picks the nearest codeword: each bit's logistic loss is weighted by its
classifier's accuracy for that language, so the prediction tolerates a few incorrect bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, make_valid_utf8

from tickledger.errors import ConfigurationError
from tickledger.llm.batches import (
    flatten_binary_array,
    broadcast_model,
    with_arrow_columns,
)
from tickledger.llm.linear_models import LinearModel, SparseRows, Training, fit

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_CODE_BITS = 31
_MAX_NGRAM_LENGTH = 3
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint64,
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages and their code matrix, `codewords`, with one row per language and one column per classifier."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    classifiers: LinearModel

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of log-odds to language probabilities with a softmax over negative codeword distances."""
        bit_weights = self.classifiers.accuracy / self.classifiers.accuracy.mean(
            axis=1, keepdims=True
        )
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        distances = loss_if_set @ (bit_weights * self.codewords).T
        distances += loss_if_clear @ (bit_weights * (1 - self.codewords)).T
        scores = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return scores / scores.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame, training: Training = Training(bits=16)
) -> LanguageModel:
    """Train a `lang` classifier on at most `training.max_rows` texts, sampled by hash with equal quotas per language.

    Rows with a null `lang` or no letters are ignored. Raises `ConfigurationError` above `MAX_LANGUAGES` languages.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ConfigurationError(f"There are more than {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageModel(
            (), codewords(1), LinearModel(np.zeros((1, 3)), np.ones((1, 1)))
        )
    label = (array_position(lit(list(counts)), col("lang")) - 1).cast("int")
    examples = labelled.select(
        "doc_id", _valid_utf8_bytes().alias("bytes"), label.alias("label")
    )
    code = codewords(len(counts))
    quotas = [training.max_rows / len(counts)] * len(counts)
    return LanguageModel(
        tuple(counts),
        code,
        fit(examples, list(counts.values()), quotas, code, byte_grams, training),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, min_lead: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, `lang_score` (0 to 1) and `ambiguous`, using only the text and without a shuffle.

    A prediction is ambiguous if its score exceeds the second-best score by less than `min_lead`. Ties go to the
    language that sorts first. If the text is null or has no letters, or the model has no languages, the prediction
    is `und` with score 0 and is marked ambiguous.
    """
    model_broadcast = broadcast_model(docs, model)

    def predict(texts: pa.Array, has_letter: pa.Array) -> tuple:
        model = model_broadcast.value
        probabilities = model.probabilities(
            model.classifiers.margins(byte_grams(texts, model.classifiers.bits))
        )
        can_predict = has_letter.to_numpy(zero_copy_only=False) & bool(model.languages)
        second_score, best_score = (
            np.sort(np.pad(probabilities, ((0, 0), (1, 0))))[:, -2:].T * can_predict
        )
        labels = pa.array([*model.languages, UNDETERMINED])
        label_indices = np.where(
            can_predict, probabilities.argmax(axis=1), len(model.languages)
        )
        return (
            labels.take(label_indices),
            best_score,
            ~can_predict | (best_score - second_score < min_lead),
        )

    schema = "lang_pred string, lang_score double, ambiguous boolean"
    return with_arrow_columns(docs, predict, schema, _valid_utf8_bytes(), _has_letter())


def codewords(num_languages: int) -> np.ndarray:
    """Build well-separated codewords: an exhaustive code for few languages, otherwise the best of many random codes."""
    if num_languages == 1:
        return np.ones((1, 1), np.int64)
    if (num_splits := 2 ** (num_languages - 1) - 1) <= _CODE_BITS:
        return np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1

    def min_hamming_distance(code: np.ndarray) -> float:
        signs = 2.0 * code - 1
        return (
            _CODE_BITS - (signs @ signs.T)[np.triu_indices(num_languages, 1)].max()
        ) / 2

    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2, _CODE_BITS)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(200)),
        key=min_hamming_distance,
    )


def byte_grams(texts: pa.Array, bits: int) -> SparseRows:
    """Extract hashed n-grams of one to three bytes from lowercased texts, treating ASCII non-letters as spaces."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = flatten_binary_array(padded)
    letters = _LETTERS_ONLY[data]
    row_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))

    def extract_ngrams(length: int) -> tuple[np.ndarray, np.ndarray]:
        count = max(len(letters) - length + 1, 0)
        ngrams = letters[:count]
        for offset in range(1, length):
            ngrams = ngrams << np.uint64(8) | letters[offset : offset + count]
        is_valid = (row_ids[:count] == row_ids[length - 1 :]) & (
            ngrams != int.from_bytes(b" " * length)
        )
        return row_ids[:count][is_valid], ngrams[is_valid]

    return SparseRows.count(
        len(texts), bits, map(extract_ngrams, range(1, _MAX_NGRAM_LENGTH + 1))
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _valid_utf8_bytes() -> Column:
    return make_valid_utf8(coalesce("text", lit(""))).cast("binary")
