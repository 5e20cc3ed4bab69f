"""Tests for suffix arrays and repeated passage removal against pure-Python reference implementations."""

import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from tests.llm.corpora import create_documents_df, random_text
from tickledger.errors import ConfigurationError
from tickledger.llm import repeated_passages, suffix_arrays
from tickledger.llm.repeated_passages import remove_repeated_passages


def assert_matches_reference(
    spark, texts: dict[int, str], length: int, keep_first: bool, **options
) -> None:
    docs = create_documents_df(spark, texts.items())
    rows = remove_repeated_passages(
        docs, min_length=length, keep_first=keep_first, **options
    ).collect()
    spans = by_hand.find_repeated_spans(
        {doc_id: text.encode() for doc_id, text in texts.items()}, length, keep_first
    )
    assert {row.doc_id: list(map(tuple, row.removed_spans)) for row in rows} == spans
    assert all(
        row.kept_bytes == by_hand.remove_spans(row.text.encode(), spans[row.doc_id])
        for row in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=3, max_size=30).map(str.encode), min_size=1, max_size=6
    ),
    st.booleans(),
)
def test_longest_previous_factors_match_brute_force(strings, narrow_keys):
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array(list(map(len, strings)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_arrays, "_SORT_KEY_BYTES", 50 if narrow_keys else 1 << 20)
        suffix_array = suffix_arrays.sort_suffixes(
            data, lengths, np.zeros(len(strings), int), 3
        )
    suffixes = [
        strings[string_id][offset:]
        for string_id, offset in zip(suffix_array.string, suffix_array.offset)
    ]
    assert suffixes == sorted(
        (s[n:] for s in strings for n in range(len(s) - 2)),
        key=lambda suffix: suffix + b"\xff",
    )

    positions = suffix_array.string * 100 + suffix_array.offset
    factors, source_mask = suffix_arrays.longest_previous_factors(
        positions, suffix_array.common, 3
    )
    for suffix, position, factor, is_source in zip(
        suffixes, positions, factors, source_mask
    ):
        matches = {
            start: len(os.path.commonprefix([suffix, other]))
            for other, start in zip(suffixes, positions)
        }
        matches = {
            start: length
            for start, length in matches.items()
            if start != position and length >= 3
        }
        assert factor == max(
            (length for start, length in matches.items() if start < position), default=0
        )
        assert bool(factor or is_source) == bool(matches)


@pytest.mark.parametrize("length, keep_first", [(1, True), (13, True), (14, False)])
def test_binary_alphabet_with_skewed_anchors_matches_reference(
    spark, length, keep_first
):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", [3, 1], k=rng.randrange(150)))
        for doc_id in range(-20, 20)
    }
    assert_matches_reference(spark, texts, length, keep_first, max_segments=8)


def test_ignores_matches_below_min_length_or_spanning_documents(spark):
    short, exact, split = (random_text(99, seed, "abcdefgh") for seed in range(3))
    texts = {
        1: f"<{short[:199]}>",
        2: f"[{short[:199]}]",
        4: f"<{exact[:200]}>",
        3: f"[{exact[:200]}]",
    }
    texts |= {
        5: split[:150],
        6: split[150:300],
        7: split[:300],
        8: "z" * 201,
        9: "y" * 200,
    }
    rows = remove_repeated_passages(create_documents_df(spark, texts.items())).collect()
    assert {row.doc_id: row.kept_bytes for row in rows if row.removed_spans} == {
        4: b"<>",
        8: b"z",
    }


def test_suffix_arrays_respect_max_segments_when_all_texts_share_a_passage(
    spark, monkeypatch
):
    passage = random_text(60, "passage")
    max_group_sizes = []
    original_fn = repeated_passages._fresh_windows

    def record_max_group_size(segments, *args):
        max_group_sizes.append(
            segments.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return original_fn(segments, *args)

    monkeypatch.setattr(repeated_passages, "_fresh_windows", record_max_group_size)
    texts = {
        doc_id: f"{random_text(40, doc_id)} {passage} {random_text(40, -doc_id)}"
        for doc_id in range(1, 300)
    }
    assert_matches_reference(spark, texts, 200, keep_first=True, max_segments=20)
    assert max_group_sizes[0] <= 20


def test_rejects_zero_min_length(spark):
    with pytest.raises(ConfigurationError):
        remove_repeated_passages(create_documents_df(spark, []), min_length=0)
