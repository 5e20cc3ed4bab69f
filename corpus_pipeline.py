"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. Every stage except
the last returns rows from its input unmodified. See `tickledger.llm` for how null and empty texts, null or duplicate
ids, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tickledger.llm.byte_pairs import encode
from tickledger.llm.exact_copies import drop_exact_duplicates
from tickledger.llm.mixing import assign_round_robin_weights, mix_sources
from tickledger.llm.near_copies import drop_near_duplicates
from tickledger.llm.quality import drop_low_quality, train_quality_model
from tickledger.llm.queries import (
    MAX_COPIES,
    MIXTURE_BUDGET,
    SOURCE_WEIGHTS,
    read_corpus_table,
    load_standard_vocabulary,
)
from tickledger.llm.staging import staging, materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on `labels`. If none are labelled, keep them all."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle similarity). Blank texts are all kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated rows keep their id; blank texts are dropped."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget=MIXTURE_BUDGET,
        max_copies=MAX_COPIES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids` and `n_tokens`. Null text produces no tokens."""
    encoded_df = encode(docs, load_standard_vocabulary()).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with staging(spark) as materialize:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_table(final_stage(spark, docs, sf_dir))
