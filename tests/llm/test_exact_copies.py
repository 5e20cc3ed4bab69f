"""Tests for exact deduplication: counting quotient filters and text comparison of duplicate candidates."""

import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import create_documents_df
from tickledger.llm.exact_copies import drop_exact_duplicates, mark_exact_copies
from tickledger.llm.quotient_filter import QuotientFilter

FINGERPRINTS = (
    st.integers(0, 2**64 - 1) | st.integers(0, 5) | st.integers(2**64 - 4, 2**64 - 1)
)


@given(st.lists(st.lists(FINGERPRINTS, max_size=80), min_size=1, max_size=5))
def test_merging_filters_of_any_size_is_lossless(partitions):
    serialized = [
        QuotientFilter.of(np.array(partition, np.uint64)).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, serialized)
    ).entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_filter_is_smaller_than_raw_fingerprints_and_duplicates_use_one_extra_slot():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    assert len(QuotientFilter.of(fingerprints).to_bytes()) < 0.85 * fingerprints.nbytes
    assert len(QuotientFilter.of(np.full(10**6, 7, np.uint64)).slots) == 2


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    texts = {
        doc_id: "hot text" if doc_id % 3 == 0 else f"text {doc_id % 500}"
        for doc_id in range(1, 700)
    }
    rows = mark_exact_copies(
        create_documents_df(spark, texts.items()), fingerprint_bits=8
    ).collect()
    min_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    group_sizes = Counter(texts.values())
    assert sorted(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in rows
    ) == [
        (doc_id, min_ids[text], group_sizes[text], min_ids[text] == doc_id)
        for doc_id, text in texts.items()
    ]


def test_deduplication_shuffles_text_column_once(spark, sample_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_exact_duplicates(
        session.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain("formatted")
    assert len(re.findall(r"Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
