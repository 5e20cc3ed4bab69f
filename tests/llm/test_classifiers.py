"""Tests for the quality and language classifiers on synthetic corpora."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    create_documents_df,
    edge_case_texts,
    random_text,
    random_words,
)
from tickledger.llm.language import (
    LanguageModel,
    byte_grams,
    codewords,
    identify_language,
    train_language_model,
)
from tickledger.llm.linear_models import LinearModel, Training
from tickledger.llm.quality import (
    drop_low_quality,
    score_quality,
    train_quality_model,
    word_grams,
)


@pytest.mark.parametrize("featurize", [word_grams, byte_grams])
def test_features_are_independent_of_batching(featurize):
    texts = pa.array([(text or "").encode() for text in edge_case_texts()])
    for index, (buckets, values) in enumerate(featurize(texts, 18)):
        unbatched = featurize(texts[index : index + 1], 18)
        assert np.array_equal(buckets, unbatched.buckets) and np.array_equal(
            values, unbatched.values
        )
        assert not len(values) or np.linalg.norm(values) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (6, 16), (7, 14), (200, 5)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codebook = codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codebook, 2)) >= distance
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook, accuracy = codewords(4), np.ones((4, 7))
    model = LanguageModel(
        tuple("abcd"), codebook, LinearModel(np.zeros((7, 3)), accuracy)
    )
    single_error_logits = (6.0 * codebook[2] - 3) * (1 - 2 * np.eye(7))
    assert set(model.probabilities(single_error_logits).argmax(axis=1)) == {2}

    tied_logits = 6.0 * codebook[2] - 3
    flipped_bits = np.flatnonzero(codebook[1] != codebook[2])[:2]
    tied_logits[flipped_bits] *= -1
    assert model.probabilities(tied_logits[None])[0, 1] == pytest.approx(
        model.probabilities(tied_logits[None])[0, 2]
    )
    accuracy[2, flipped_bits] = 0.5
    assert model.probabilities(tied_logits[None]).argmax() == 2


def test_identifies_nine_languages_and_flags_mixed_text_as_ambiguous(spark):
    rng = random.Random(0)
    syllables = {
        f"l{n}": ["".join(rng.choices("abcdefghiklmnoprstuäж", k=2)) for _ in range(12)]
        for n in range(9)
    }
    rows = [
        (n, random_text(30, n, syllables[f"l{n % 9}"]), f"l{n % 9}") for n in range(900)
    ]
    mixed_rows = [
        (
            -n,
            f"{random_text(n, n, syllables['l0'])} {random_text(100 - n, n, syllables['l1'])}",
            None,
        )
        for n in range(1, 100)
    ]
    docs = create_documents_df(spark, rows + mixed_rows)
    predictions = identify_language(
        docs, train_language_model(docs.filter("doc_id < 600"))
    ).collect()
    assert all(
        (row.lang_pred, row.ambiguous) == (row.lang, False)
        for row in predictions
        if row.doc_id >= 600
    )
    ambiguous_shares = [-row.doc_id for row in predictions if row.ambiguous]
    assert ambiguous_shares and all(30 < share < 70 for share in ambiguous_shares)


def test_quality_model_generalises_to_unseen_words_and_is_independent_of_partitioning(
    spark,
):
    def make_text(n: int) -> str:
        return (
            " ".join(random_words(1, n, "abcdefghijklmnopqrstuvwxyz") * 40)
            if n % 4 == 0
            else random_text(40, n)
        )

    docs = create_documents_df(spark, [(n, make_text(n)) for n in range(6400)])
    labels_df = docs.filter("doc_id < 6000").select(
        "doc_id", (col("doc_id") % 4 != 0).cast("int").alias("quality")
    )
    model = train_quality_model(docs, labels_df)
    filtered_df = drop_low_quality(docs.filter("doc_id >= 6000"), model)
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(6000, 6400) if n % 4
    }
    assert np.array_equal(
        model.weights, train_quality_model(docs.repartition(7), labels_df).weights
    )
    sparse_model = train_quality_model(docs, labels_df, Training(max_rows=500, l1=0.2))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 5
    )


def test_quality_score_is_one_half_without_labels(spark):
    docs = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(
        docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    )
    assert [row.quality_score for row in score_quality(docs, model).collect()] == [
        0.5,
        0.5,
    ]
