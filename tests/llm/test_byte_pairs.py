"""Tests for the prefix-table BPE tokenizer, using tiktoken as the reference."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.by_hand import public_encoding
from tests.llm.corpora import create_documents_df
from tickledger.errors import ConfigurationError
from tickledger.llm import byte_pairs
from tickledger.llm.byte_pairs import (
    PrefixTable,
    Vocabulary,
    apply_edits,
    decode,
    encode,
)
from tickledger.llm.queries import load_standard_vocabulary

FRAGMENTS = [
    *"aaeehtns01.-=é語😀\n\t\x1c\x85 ",
    " ",
    " ",
    "  ",
    "'s",
    "'",
    "ll",
    "the",
    "ing",
    "tion",
    "0000",
    "....",
]


def random_fragment_text(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))


@settings(deadline=None)
@given(
    st.text("aehinrst", max_size=40)
    | st.text("=-.*", max_size=90)
    | st.text("01", max_size=40)
)
def test_prefix_table_matches_tiktoken_after_each_append(piece):
    table = PrefixTable(load_standard_vocabulary())
    for end, character in enumerate(piece, 1):
        table.append(character.encode())
        assert table.tokens() == public_encoding().encode_ordinary(piece[:end])


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_random_and_unicode_texts_round_trip_and_match_tiktoken(spark, name):
    rng = random.Random(0)
    vocabulary = Vocabulary.read(Path(os.environ["TOKENIZER_DIR"]) / name)
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [random_fragment_text(rng, 80) for _ in range(3000)] + [
        "'s".join(characters[start::50]) for start in range(50)
    ]
    rows = (
        decode(
            encode(create_documents_df(spark, enumerate(texts)), vocabulary), vocabulary
        )
        .toArrow()
        .sort_by("doc_id")
    )
    assert rows["decoded"].to_pylist() == [text.encode() for text in texts]
    expected = public_encoding(name).encode_ordinary_batch(texts)
    assert [
        text[:50]
        for text, a, b in zip(texts, rows["token_ids"].to_pylist(), expected)
        if a != b
    ] == []


def test_encoder_cache_stays_bounded_for_texts_without_spaces(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_BYTES", 100_000)
    rng = random.Random(2)
    encoder = byte_pairs._Encoder(load_standard_vocabulary())
    for text in (
        "the strand " + "".join(rng.choices("acgt", k=5000)) for _ in range(60)
    ):
        assert encoder.encode([text.encode()]).to_pylist() == [
            public_encoding().encode_ordinary(text)
        ]
        assert (
            sum(len(piece) + len(ids) for piece, ids in encoder._known.items())
            < 125_000
        )


def test_apply_edits_matches_encoding_of_edited_text(spark):
    rng = random.Random(1)
    tokenize = public_encoding().encode_ordinary
    cases = [
        (None, None, None, "new", "new"),
        (tokenize("it i"), None, None, "s", "it is"),
    ]
    cases.append((tokenize("ab"), -4, 1, None, "b"))
    for text in (random_fragment_text(rng, 60) for _ in range(1500)):
        (start, stop), replacement = sorted(
            rng.choices(range(len(text) + 1), k=2)
        ), random_fragment_text(rng, 4)
        offsets = len(text[:start].encode()), len(text[:stop].encode())
        cases.append(
            (
                tokenize(text),
                *offsets,
                replacement,
                text[:start] + replacement + text[stop:],
            )
        )
    schema = "token_ids array<int>, edit_start int, edit_stop int, replacement string, wanted string"
    rows = apply_edits(
        spark.createDataFrame(cases, schema).coalesce(2), load_standard_vocabulary()
    ).collect()
    assert len(rows) == len(cases) and all(
        row.token_ids == tokenize(row.wanted) for row in rows
    )


def test_unknown_and_null_ids_decode_to_null(spark):
    token_id_lists = [None, [], [64, 65], [64, None], [-1], [50256]]
    decoded_df = decode(
        spark.createDataFrame(zip(token_id_lists), "token_ids array<int>").coalesce(1),
        load_standard_vocabulary(),
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        b"ab",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("bytes_known, extra", [(255, {}), (256, {b"abc": 256})])
def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens(
    bytes_known, extra
):
    with pytest.raises(ConfigurationError):
        Vocabulary({bytes([byte]): byte for byte in range(bytes_known)} | extra)
