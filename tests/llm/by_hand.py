"""Brute-force reference implementations of the corpus operators."""

import base64
import os
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import tiktoken

from tickledger.llm.byte_pairs import SPLIT_PATTERN


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir) / "documents.parquet")).create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def find_repeated_spans(
    texts: dict[int, bytes], length: int, keep_first: bool
) -> dict[int, list[tuple[int, int]]]:
    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]

    counts = Counter(window for text in texts.values() for window in hash_windows(text))
    seen = set()
    spans = {}
    for doc_id, text in sorted(texts.items()):
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(hash_windows(text)):
            if window in seen if keep_first else counts[window] > 1:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    remaining = bytearray(text)
    for start, stop in reversed(spans):
        del remaining[start:stop]
    return bytes(remaining)


def shingles(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_components(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return components(list(shingle_sets), edges)


def capped_targets(
    sizes: dict, weights: dict, budget: Fraction, max_copies: int
) -> dict:
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            source: max_copies * sizes[source]
            for source in pending
            if shares[source] > max_copies * sizes[source]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


@cache
def public_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
