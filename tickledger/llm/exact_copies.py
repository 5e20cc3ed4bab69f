"""Exact deduplication, prefiltered with counting quotient filters.

Each partition counts its texts' fingerprints in filters, one per shard of the fingerprint space. Only the filters
are shuffled and merged. A text whose fingerprint was counted once is unique; the others are compared byte by byte.
Duplicates are aggregated map-side before both shuffles, so a group of any size sends one entry per task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    regexp_replace,
    sha2,
    shiftleft,
    xxhash64,
)

from tickledger.errors import IntegrityError, ConfigurationError
from tickledger.llm.batches import map_batches, run_starts, rebatch_by_key
from tickledger.llm.documents import (
    document_key,
    select_documents,
    join_document_results,
)
from tickledger.llm.quotient_filter import QuotientFilter
from tickledger.llm.staging import staging, materialize_table
from tickledger.operators.keyed import lookup
from tickledger.workspace import get_shuffle_partitions

_FILTER_ENTRIES = 1 << 20


def mark_exact_copies(docs: DataFrame, *, fingerprint_bits: int = 64) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and `text_sha256` for groups of texts that differ only in whitespace.

    Each run of ASCII whitespace is treated as one space, and null text as empty. `keep_id` is the group's smallest
    `doc_id`, or null if no row in the group has one, and rows with that id are marked `kept`. Duplicate rows all count
    towards `group_size`. Lowering `fingerprint_bits` causes more text comparisons but does not change the result.
    """
    return join_document_results(docs, _find_duplicate_groups(docs, fingerprint_bits))


def drop_exact_duplicates(docs: DataFrame, *, fingerprint_bits: int = 64) -> DataFrame:
    """Return exactly one row per `mark_exact_copies` group, with the columns of `docs`."""
    return select_documents(
        docs, _find_duplicate_groups(docs, fingerprint_bits).filter("kept")
    )


def _find_duplicate_groups(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    if not 1 <= fingerprint_bits <= 64:
        raise ConfigurationError(
            f"A fingerprint has 1 to 64 bits, not {fingerprint_bits}"
        )
    texts = docs.select(document_key(), "text")
    digests = materialize_table(
        texts.select("document", sha2(_normalize_text(), 256).alias("text_sha256"))
    )
    fingerprints = digests.withColumn(
        "fingerprint", shiftleft(xxhash64("text_sha256"), 64 - fingerprint_bits)
    )

    with staging(docs.sparkSession) as stage:
        duplicates = stage(_find_duplicate_fingerprints(fingerprints))
        candidates = lookup(
            fingerprints,
            duplicates,
            ["fingerprint"],
            spread_by="document",
            how="left_semi",
        ).select("document")
        candidate_texts = lookup(
            texts, stage(candidates), ["document"], spread_by=None, how="left_semi"
        )
        text_groups = candidate_texts.groupBy(_normalize_text().alias("text")).agg(
            F.min("document.doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups = materialize_table(
            text_groups.select(
                sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"
            )
        )
    # From here on, groups are keyed by digest to avoid shuffling the texts again.
    if not groups.groupBy("text_sha256").count().filter("count > 1").isEmpty():
        raise IntegrityError("Two different texts have the same SHA-256 digest")

    keep_id = coalesce("keep_id", "document.doc_id")
    return lookup(
        digests.distinct(), groups, ["text_sha256"], spread_by="document", how="left"
    ).select(
        "document",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("document.doc_id")).alias("kept"),
        "text_sha256",
    )


def _normalize_text() -> Column:
    # The pattern skips single spaces, which are by far the most common whitespace runs.
    return regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def _find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    """Return the fingerprints that occur more than once in the merged filters."""
    spark = df.sparkSession
    num_shards = max(
        4 * spark.sparkContext.defaultParallelism, -(-df.count() // _FILTER_ENTRIES)
    )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for table in _coalesce_batches(batches, _FILTER_ENTRIES):
            shard_ids, fingerprints = (
                column.to_numpy() for column in table.sort_by("shard").columns
            )
            shard_starts = run_starts(shard_ids)
            parts = np.split(fingerprints.view(np.uint64), shard_starts[1:])
            yield shard_ids[shard_starts], [
                QuotientFilter.of(part).to_bytes() for part in parts
            ]

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard in rebatch_by_key(batches, "shard", 1):
            merged = QuotientFilter.merge(
                map(QuotientFilter.from_bytes, shard["filter"].to_pylist())
            )
            fingerprints, counts = merged.entries()
            yield (fingerprints[counts > 1].view(np.int64),)

    sharded = df.select(
        pmod(F.hash("fingerprint"), num_shards).alias("shard"), "fingerprint"
    )
    filters = map_batches(sharded, build_filters, "shard int, filter binary")
    shuffled = filters.repartition(
        min(num_shards, get_shuffle_partitions(spark)), "shard"
    ).sortWithinPartitions("shard")
    return map_batches(shuffled, merge_filters, "fingerprint long")


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `min_rows` rows. The last table may be smaller."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
