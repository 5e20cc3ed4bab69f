"""Remove repeated passages using suffix arrays and longest previous factors (LPF).

A *window* is a substring of `min_length` bytes. Its *anchor* is its minimizer: the smallest hash among its k-grams,
where k is `min_length - max_anchor_offset`. Identical windows have the same anchor, so the corpus-wide suffix array can
be partitioned into one small array per anchor. Consecutive windows usually share an anchor and are shuffled together
as one *segment*.

Each step emits the windows it has proved *fresh* (not duplicates), and all other windows are removed. This avoids
joining results back to every occurrence of a frequent passage. Hashes are used only to partition the work; a window is
removed only after a byte-level comparison.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from tickledger.errors import ConfigurationError
from tickledger.llm.batches import (
    flatten_binary_array,
    map_batches,
    concat_ranges,
    run_starts,
    mix_uint64,
    text_bytes,
    rebatch_by_key,
    with_arrow_columns,
)
from tickledger.llm.documents import (
    DOCUMENT_TYPE,
    document_key,
    unique_column_name,
    join_document_results,
)
from tickledger.llm.staging import Stage, staging, materialize_table
from tickledger.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tickledger.operators.keyed import lookup, union_all
from tickledger.workspace import get_shuffle_partitions

_WINDOW_BATCH_SIZE = 1 << 16
_SEGMENT_BATCH_SIZE = 512
_RUNS_SCHEMA = f"document {DOCUMENT_TYPE}, start int, stop int"

Span = tuple[int, int]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_length: int = 200,
    keep_first: bool = True,
    max_segments: int = 2048,
) -> DataFrame:
    """Add `removed_spans` (maximal duplicate byte ranges, [start, stop)) and `kept_bytes` (the remaining text).

    A byte is removed if it is part of a `min_length`-byte substring that also occurs earlier, ordered by `doc_id` and
    then offset. If `keep_first` is False, first occurrences are removed too. Matches may overlap or occur within one
    document, but never cross document boundaries. Rows with the same id and text count as a single occurrence if
    `keep_first` is True, and as duplicates otherwise. Nothing is removed from null or short texts. The output is
    binary because a span boundary can fall inside a multi-byte character.

    Anchors with more than `max_segments` distinct segments are split so that no task receives an unbounded group.
    """
    if min_length < 1 or max_segments < 1:
        raise ConfigurationError("min_length and max_segments must be positive")
    texts = docs.select(document_key(), text_bytes().alias("bytes"))
    max_anchor_offset = min_length * 2 // 3
    with staging(docs.sparkSession) as stage:
        unique_runs = stage(
            _merge_runs_by_document(
                _find_unique_anchor_windows(texts, min_length, max_anchor_offset)
            )
        )
        candidates = texts.join(unique_runs, "document", "left").withColumns(
            {"start": lit(0), "copies": lit(1)}
        )
        segments = union_all(
            _iter_bounded_segment_groups(
                candidates, min_length, max_anchor_offset, max_segments, stage
            )
        )
        runs = _fresh_windows(segments, min_length, keep_first).unionByName(
            unique_runs.select("document", inline("fresh"))
        )
        fresh_by_document = materialize_table(_merge_runs_by_document(runs))

    def remove_duplicate_spans(texts: pa.Array, fresh_runs: pa.Array) -> tuple:
        removed_spans, kept_bytes = [], []
        for text, runs in zip(texts.to_pylist(), _to_span_lists(fresh_runs)):
            removed_spans.append(
                _get_covered_spans(
                    _iter_gaps(runs, len(text) - min_length + 1), min_length
                )
            )
            kept_bytes.append(
                b"".join(
                    text[start:stop]
                    for start, stop in _iter_gaps(removed_spans[-1], len(text))
                )
            )
        return removed_spans, kept_bytes

    fresh_col = unique_column_name(docs, "fresh")
    joined = join_document_results(
        docs, fresh_by_document.withColumnRenamed("fresh", fresh_col)
    )
    schema = "removed_spans array<struct<start: int, stop: int>>, kept_bytes binary"
    return with_arrow_columns(
        joined, remove_duplicate_spans, schema, text_bytes(), col(fresh_col)
    ).drop(fresh_col)


def _find_unique_anchor_windows(
    texts: DataFrame, min_length: int, max_anchor_offset: int
) -> DataFrame:
    """Return runs of windows whose anchor is unique in the corpus. This rules out most text without shuffling any."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            texts = batch["bytes"].to_pylist()
            row, start, stop, anchor, anchor_repeats = _split_into_segments(
                texts, [[]] * len(texts), min_length, max_anchor_offset
            )
            yield *batch["document"].take(
                row
            ).flatten(), start, stop, anchor, 1 + anchor_repeats

    anchors = map_batches(
        texts,
        extract_anchors,
        "doc_id long, text_hash long, start int, stop int, anchor long, n int",
    )
    position_aggs = [
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "start", "stop")
    ]
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("n").alias("n"), *position_aggs)
        .filter("n = 1")
    )
    return unique_anchors.select(
        struct("doc_id", "text_hash").alias("document"), "start", "stop"
    )


def _iter_bounded_segment_groups(
    candidates: DataFrame,
    min_length: int,
    max_anchor_offset: int,
    max_segments: int,
    stage: Stage,
) -> Iterator[DataFrame]:
    """Yield DataFrames of distinct segments, re-splitting skewed anchors with longer k-grams, up to a full window."""
    while True:
        segments = stage(
            _deduplicate_segments(candidates, min_length, max_anchor_offset)
        )
        skewed_anchors = stage(
            segments.groupBy("anchor")
            .count()
            .filter(col("count") > max_segments)
            .select("anchor")
        )
        if max_anchor_offset == 0 or skewed_anchors.isEmpty():
            yield segments
            return
        yield lookup(
            segments, skewed_anchors, ["anchor"], spread_by="document", how="left_anti"
        )
        candidates = lookup(
            segments, skewed_anchors, ["anchor"], spread_by="document", how="left_semi"
        )
        candidates = candidates.withColumn(
            "fresh", lit(None).cast("array<struct<start: int, stop: int>>")
        )
        max_anchor_offset //= 4


def _deduplicate_segments(
    candidates: DataFrame, min_length: int, max_anchor_offset: int
) -> DataFrame:
    """Return the distinct segments outside each row's `fresh` runs, with their first position and occurrence count."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            texts = batch["bytes"].to_pylist()
            row, start, stop, anchor, _ = _split_into_segments(
                texts, _to_span_lists(batch["fresh"]), min_length, max_anchor_offset
            )
            spans = zip(row.tolist(), start.tolist(), (stop + min_length - 1).tolist())
            source = batch.select(["document", "start", "copies"]).take(row)
            segment_bytes = [texts[index][begin:end] for index, begin, end in spans]
            yield anchor, segment_bytes, source["document"], source[
                "start"
            ].to_numpy() + start, source["copies"]

    schema = (
        f"anchor long, bytes binary, document {DOCUMENT_TYPE}, start int, copies long"
    )
    first_occurrence = F.min(
        struct(isnull("document.doc_id"), "document", "start")
    ).alias("first")
    segments = map_batches(candidates, extract_segments, schema)
    deduplicated = segments.groupBy("anchor", "bytes").agg(
        first_occurrence, F.sum("copies").alias("copies")
    )
    return deduplicated.select(
        "anchor", "bytes", "first.document", "first.start", "copies"
    )


def _fresh_windows(segments: DataFrame, min_length: int, keep_first: bool) -> DataFrame:
    """Return runs of windows with no earlier match, or with no match at all if `keep_first` is False."""

    def match_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_key(batches, "anchor", _SEGMENT_BATCH_SIZE):
            data, offsets = flatten_binary_array(batch["bytes"])
            group_ids = np.unique(batch["anchor"].to_numpy(), return_inverse=True)[1]
            suffixes = sort_suffixes(data, np.diff(offsets), group_ids, min_length)
            starts = batch["start"].to_numpy()[suffixes.string] + suffixes.offset
            positions = (
                _rank_documents(batch["document"])[suffixes.string] << 32 | starts
            )
            lpf, is_source = longest_previous_factors(
                positions, suffixes.common, min_length
            )
            is_fresh = lpf < min_length
            if not keep_first:
                is_fresh &= ~is_source & (
                    batch["copies"].to_numpy()[suffixes.string] == 1
                )

            fresh_positions = np.sort(
                suffixes.string[is_fresh] << 32 | starts[is_fresh]
            )
            run_offsets = run_starts(fresh_positions - np.arange(len(fresh_positions)))
            row, start = np.divmod(fresh_positions[run_offsets], 1 << 32)
            yield batch["document"].take(row), start, start + np.diff(
                np.r_[run_offsets, len(fresh_positions)]
            )

    partitioned = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return map_batches(partitioned, match_suffixes, _RUNS_SCHEMA)


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into a sorted `fresh` array.

    Runs never overlap, so dropping shared endpoints merges adjacent runs.
    """
    starts = collect_list("start")
    stops = collect_list("stop")
    endpoints = runs.groupBy("document").agg(
        sort_array(array_except(starts, stops)).alias("start"),
        sort_array(array_except(stops, starts)).alias("stop"),
    )
    return endpoints.select("document", arrays_zip("start", "stop").alias("fresh"))


def _split_into_segments(
    texts: list[bytes],
    excluded_runs: list[list[Span]],
    min_length: int,
    max_anchor_offset: int,
) -> tuple[np.ndarray, ...]:
    """Split texts into segments, skipping the windows in `excluded_runs`.

    Returns parallel arrays of text index, window start, window stop, anchor, and whether the anchor repeats within
    the segment.
    """
    chunks = [
        (row, start, min(stop - start, _WINDOW_BATCH_SIZE))
        for row, text in enumerate(texts)
        for gap_start, stop in _iter_gaps(
            excluded_runs[row], len(text) - min_length + 1
        )
        for start in range(gap_start, stop, _WINDOW_BATCH_SIZE)
    ]
    if not chunks:
        return (np.empty(0, np.int64),) * 5
    chunk_array = np.array(chunks)
    batches = np.split(
        chunk_array,
        run_starts(np.cumsum(chunk_array[:, 2] + min_length) // _WINDOW_BATCH_SIZE)[1:],
    )
    return tuple(
        map(
            np.concatenate,
            zip(
                *(
                    _segment_batch(texts, batch, min_length, max_anchor_offset)
                    for batch in batches
                )
            ),
        )
    )


def _segment_batch(
    texts: list[bytes], chunks: np.ndarray, min_length: int, max_anchor_offset: int
) -> tuple[np.ndarray, ...]:
    """Compute the `_split_into_segments` arrays for one batch of chunks, sized to fit the CPU cache.

    Each chunk is (text index, first window, window count).
    """
    rows, starts, window_counts = chunks.T
    sizes = window_counts + min_length - 1
    data = b"".join(
        texts[row][start : start + size]
        for row, start, size in zip(rows, starts, sizes)
    )
    hashes = _hash_substrings(data, min_length - max_anchor_offset)
    anchor_idx = _sliding_argmin(hashes, max_anchor_offset + 1)
    anchors = hashes[anchor_idx].view(np.int64)

    chunk_offsets = np.cumsum(sizes) - sizes
    boundaries = np.unique(
        np.r_[run_starts(anchors), chunk_offsets, chunk_offsets + window_counts]
    )
    chunk_idx = chunk_offsets.searchsorted(boundaries[:-1], "right") - 1
    in_chunk = boundaries[:-1] < (chunk_offsets + window_counts)[chunk_idx]
    # Periodic text has long runs of one anchor. Capping segment length yields identical segments that get deduplicated.
    seg_counts = np.where(
        in_chunk, -(-np.diff(boundaries) // (max_anchor_offset + 1)), 0
    )
    seg_starts = np.repeat(boundaries[:-1], seg_counts) + concat_ranges(seg_counts) * (
        max_anchor_offset + 1
    )
    seg_stops = np.minimum(
        seg_starts + max_anchor_offset + 1, np.repeat(boundaries[1:], seg_counts)
    )
    chunk_idx = np.repeat(chunk_idx, seg_counts)
    shift = (starts - chunk_offsets)[chunk_idx]
    return (
        rows[chunk_idx],
        seg_starts + shift,
        seg_stops + shift,
        anchors[seg_starts],
        anchor_idx[seg_starts] != anchor_idx[seg_stops - 1],
    )


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every `length`-byte substring, combining the hashes of shorter substrings by prefix doubling."""
    prefix_length = min(length, 8)
    words = np.ndarray(len(data) - prefix_length + 1, "<u8", data + bytes(8), strides=1)
    hashes = words & np.uint64(256**prefix_length - 1)
    while step := min(prefix_length, length - prefix_length):
        hashes = mix_uint64(hashes[:-step]) + hashes[step:]
        prefix_length += step
    return mix_uint64(hashes)


def _sliding_argmin(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the argmin of every `count` consecutive hashes by their upper 32 bits, breaking ties by lowest index."""
    packed_minima = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, count - width):
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        width += step
    return packed_minima.view(np.int64) & 0xFFFFFFFF


def _rank_documents(documents: pa.StructArray) -> np.ndarray:
    """Dense-rank documents by id (nulls last) and then text hash, matching the Spark ordering in this module."""
    id_ranks, hash_ranks = (
        pc.rank(field, tiebreaker="dense").to_numpy() for field in documents.flatten()
    )
    return np.unique(id_ranks << np.uint64(32) | hash_ranks, return_inverse=True)[1]


def _to_span_lists(lists: pa.ListArray) -> list[list[Span]]:
    return [
        [(span["start"], span["stop"]) for span in spans or ()]
        for spans in lists.to_pylist()
    ]


def _iter_gaps(spans: Iterable[Span], end: int) -> Iterator[Span]:
    """Yield the ranges in [0, `end`) not covered by `spans`, which must be sorted and disjoint."""
    prev_stop = 0
    for start, stop in [*spans, (end, end)]:
        if start > prev_stop:
            yield prev_stop, start
        prev_stop = stop


def _get_covered_spans(window_runs: Iterable[Span], min_length: int) -> list[Span]:
    """Convert sorted runs of windows to byte ranges, merging those that overlap or are adjacent."""
    spans = []
    for start, stop in window_runs:
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + min_length - 1))
    return spans
