"""Predefined reports that run the corpus operators on a directory of `documents`, `labels` and `embeddings` tables."""

import os
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tickledger.errors import MissingInputError
from tickledger.llm.byte_pairs import Vocabulary, decode, encode
from tickledger.llm.exact_copies import mark_exact_copies
from tickledger.llm.language import identify_language, train_language_model
from tickledger.llm.licenses import scan_licenses
from tickledger.llm.mixing import assign_round_robin_weights, plan_mixture
from tickledger.llm.near_copies import SimilarityConfig, mark_near_copies
from tickledger.llm.neighbours import build_index, nearest_neighbours
from tickledger.llm.pseudonyms import pseudonymize
from tickledger.llm.quality import score_quality, train_quality_model
from tickledger.llm.repeated_passages import remove_repeated_passages
from tickledger.sources.tables import table_path

# The standard mixture has a budget of 1.5x the corpus word count and at most two copies of each document.
SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_BUDGET = 1.5
MAX_COPIES = 2

_COMMON_NOTICES = ("mit license", "apache license", "general public license")
_DEMONSTRATION_KEY = "a public key that protects nothing"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    if not (vocabulary_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.tiktoken"
        )
    return _read_vocabulary(Path(vocabulary_dir) / "byte_bpe_50k.tiktoken")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a hash of the remainder."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return remove_repeated_passages(docs, min_length=200, keep_first=False).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mixture samples from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mixture(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget=MIXTURE_BUDGET,
        max_copies=MAX_COPIES,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of each `vec_id` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), 20
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group after whitespace normalization, and which member is retained."""
    marked_docs = mark_exact_copies(read_corpus_table(spark, data_dir, "documents"))
    return marked_docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with hashes of its token ids and decoded bytes."""
    vocabulary = load_standard_vocabulary()
    encoded = encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _assign_fold(5) == 0
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_holdout))
    )
    score = col("lang_score").alias("score")
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", score, "ambiguous"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document using `$PSEUDONYM_KEY`, falling back to an insecure demo key."""
    key = os.environ.get("PSEUDONYM_KEY", _DEMONSTRATION_KEY)
    pii_types = array_join(array_sort(array_distinct("replaced")), ",").alias("kinds")
    pseudonymized = pseudonymize(read_corpus_table(spark, data_dir, "documents"), key)
    return pseudonymized.select(
        "doc_id", "text", size("replaced").cast("long").alias("n_replaced"), pii_types
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _assign_fold(3) == 1
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    prediction = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model, name="score").select(
        "doc_id", is_holdout.alias("held_out"), "score", prediction
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's MIT, Apache and GPL notice positions, all detected licenses and its restriction score."""
    common_notices = F.filter(
        "notices", lambda notice: notice.phrase.isin(*_COMMON_NOTICES)
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(common_notices).cast("long").alias("n_base"),
        array_min(common_notices["word"]).alias("first_word"),
        array_max(common_notices["word"]).alias("last_word"),
        array_join(array_sort(array_distinct(common_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component, linking texts with three-word shingle Jaccard similarity >= 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked_docs = mark_near_copies(
        docs, SimilarityConfig(shingle_words=3, similarity=0.85)
    )
    return marked_docs.select("doc_id", "n_shingles", "component_id", "kept")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


_read_vocabulary = cache(Vocabulary.read)
