"""Byte-level BPE using dynamic programming over prefixes.

Dropping the last token of a BPE encoding leaves the encoding of the remaining bytes. A table of the last token of
every prefix therefore holds the encodings of all prefixes, and appending a byte adds one entry without changing any.
Tasks encode the distinct pieces of their texts in sorted order, reusing the entries for each common prefix.
"""

from __future__ import annotations

import base64
import re
import sys
from array import array
from collections.abc import Iterable
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickledger.errors import ConfigurationError
from tickledger.llm.batches import (
    to_list_array,
    broadcast_model,
    text_bytes,
    with_arrow_columns,
)

# Pre-tokenization pattern of the public byte-level vocabularies. Tokens never span the resulting pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points that became letters or digits after Unicode 16. The public tokenizers split them as symbols.
_NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# A visible ASCII character followed by whitespace is always a piece boundary, regardless of context.
_PIECE_BOUNDARY_PATTERN = rb"(?<=[!-~])(?=[ \t\r\n])"

_NONE = -1
_MERGE_CACHE_SIZE = 1 << 18
_REMEMBERED_BYTES = 32 << 20


class Vocabulary:
    """A BPE vocabulary: token ranks and the pair of lower-ranked tokens that merges into each token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigurationError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.byte_tokens = [ranks[bytes([byte])] for byte in range(256)]
        self.merges: dict[int, int] = {}
        self.right_part = [_NONE] * self.size
        token_bytes = [None] * self.size
        for token, rank in ranks.items():
            token_bytes[rank] = token
        self.lengths = [len(token or b"") for token in token_bytes]
        self.spellings = pa.array(token_bytes, pa.binary())

        for rank, token in enumerate(token_bytes):
            if self.lengths[rank] > 1:
                parts = PrefixTable(self).encode(token)
                if len(parts) != 2:
                    raise ConfigurationError(
                        f"Token {rank} is not the merge of two tokens of lower rank"
                    )
                self.merges[parts[0] * self.size + parts[1]] = rank
                self.right_part[rank] = parts[1]

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def first_merge(self, left: int, right: int) -> int:
        """Return the token `right` forms with a suffix of `left` before that suffix merges leftwards, or `_NONE`."""
        result, rank_limit = _NONE, self.size
        while left != _NONE:
            merged = self.merges.get(left * self.size + right, rank_limit)
            if merged < rank_limit:
                result = merged
            left, rank_limit = self.right_part[left], left
        return result


class PrefixTable:
    """Stores the last token of the encoding of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._data = b""
        self._last = [_NONE]
        self._merges: dict[int, int] = {}

    def append(self, data: bytes) -> None:
        """Extend the table, merging each new byte's token leftwards until no further merge applies."""
        vocabulary = self._vocabulary
        last_tokens = self._last
        merge_cache = self._merges
        size = vocabulary.size
        lengths = vocabulary.lengths
        if len(merge_cache) > _MERGE_CACHE_SIZE:
            merge_cache.clear()
        for token in map(vocabulary.byte_tokens.__getitem__, data):
            while True:
                previous = last_tokens[-lengths[token]]
                merged = merge_cache.get(pair := previous * size + token)
                if merged is None:
                    merged = merge_cache[pair] = vocabulary.first_merge(previous, token)
                if merged == _NONE:
                    break
                token = merged
            last_tokens.append(token)
        self._data += data

    def tokens(self) -> list[int]:
        """Return the encoding of the current input by backtracking from its end."""
        last_tokens = self._last
        lengths = self._vocabulary.lengths
        tokens = []
        end = len(self._data)
        while end:
            tokens.append(token := last_tokens[end])
            end -= lengths[token]
        return tokens[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Replace the input with `data` and return its encoding, reusing the entries for the common prefix."""
        prefix_length = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_length += 1
        self._data = data[:prefix_length]
        del self._last[prefix_length + 1 :]
        self.append(data[prefix_length:])
        return self.tokens()


class _Encoder:
    """A per-worker prefix table and piece cache. The cache is bounded in bytes, as a piece can be a whole text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._table = PrefixTable(vocabulary)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        newer = re.sub(
            r"\s*(\w+)\s*",
            lambda match: chr(int(match[1], 16)),
            f"[{_NEWER_CHARACTERS}]",
        )
        self._newer = re.compile(newer)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._slow_pattern = regex.compile(
            re.sub(r"\\p\{.\}", rf"[\g<0>--{newer}]", SPLIT_PATTERN), regex.VERSION1
        )

    def encode(self, texts: Iterable[bytes]) -> pa.ListArray:
        strings = [text.decode(errors="replace") for text in texts]
        cache = self._known
        for pattern in (self._pattern, self._slow_pattern):
            pieces = list(map(pattern.findall, strings))
            distinct_pieces = set(chain.from_iterable(pieces))
            if not self._newer.search(
                "".join(filterfalse(str.isascii, distinct_pieces))
            ):
                break
        if self._known_bytes > _REMEMBERED_BYTES:
            cache.clear()
            self._known_bytes = 0
        for piece in sorted(distinct_pieces.difference(cache)):
            cache[piece] = array("i", self._table.encode(piece.encode())).tobytes()
            self._known_bytes += sys.getsizeof(piece) + sys.getsizeof(cache[piece])
        packed = [
            b"".join(map(cache.__getitem__, text_pieces)) for text_pieces in pieces
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32), (len(ids) // 4 for ids in packed)
        )

    def edit(
        self, ids: np.ndarray, start: int, stop: int, replacement: bytes
    ) -> np.ndarray:
        token_bytes = self.vocabulary.spellings.take(ids)
        text = b"".join(token_bytes.to_pylist())
        start = min(max(start, 0), len(text))
        stop = max(stop, start)
        head, tail = text[:start], text[stop:]
        before = regex.search(_PIECE_BOUNDARY_PATTERN, head, flags=regex.REVERSE)
        after = regex.search(_PIECE_BOUNDARY_PATTERN, tail)
        head = head[before.start() :] if before else head
        tail = tail[: after.start()] if after else tail
        offsets = np.r_[0, np.cumsum(pc.binary_length(token_bytes).to_numpy())]
        first, last = offsets.searchsorted([start - len(head), stop + len(tail)])
        return np.concatenate(
            [ids[:first], self.encode([head + replacement + tail]).values, ids[last:]]
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` without a shuffle. There are no special tokens; null and empty texts yield no ids."""
    encoder = broadcast_model(docs, _Encoder(vocabulary))

    def encode_batch(texts: pa.Array) -> tuple:
        return (encoder.value.encode(texts.to_pylist()),)

    return with_arrow_columns(docs, encode_batch, "token_ids array<int>", text_bytes())


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` to bytes in `decoded`, which is null if the array is null or has a null or unknown id."""
    token_bytes = broadcast_model(rows, vocabulary.spellings)

    def decode_batch(id_lists: pa.Array) -> tuple:
        ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes.value))
        )
        lengths = id_lists.value_lengths().fill_null(0).tolist()
        tokens = to_list_array(
            token_bytes.value.take(pc.if_else(in_range, ids, None)), lengths
        )
        return (pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None),)

    return with_arrow_columns(rows, decode_batch, "decoded binary", col("token_ids"))


def apply_edits(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Update `token_ids` from `encode`, replacing the byte range [`edit_start`, `edit_stop`) with `replacement`.

    Only the words around the edit are re-encoded, and the result equals encoding the whole edited text. Offsets must
    not split a character, and are clamped to the text's bounds. A null start appends, a null stop inserts, a null
    replacement deletes, and null `token_ids` are treated as empty.
    """
    encoder = broadcast_model(rows, _Encoder(vocabulary))

    def edit_batch(id_lists: pa.Array, *edit_columns: pa.Array) -> tuple:
        edits = zip(*(column.to_pylist() for column in edit_columns))
        return (
            [
                encoder.value.edit(ids.values.to_numpy(), *edit)
                for ids, edit in zip(id_lists, edits)
            ],
        )

    start = coalesce("edit_start", lit(1 << 62))
    replacement = coalesce(col("replacement").cast("binary"), lit(b""))
    inputs = (
        coalesce("token_ids", F.array()),
        start,
        coalesce("edit_stop", start),
        replacement,
    )
    return with_arrow_columns(rows, edit_batch, "token_ids array<int>", *inputs)
