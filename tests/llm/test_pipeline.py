"""End-to-end tests for the corpus pipeline."""

import pickle
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from tests.llm import by_hand
from tests.llm.corpora import read_rows, read_texts
from tickledger.llm.batches import broadcast_model, rebatch_by_key
from tickledger.llm.linear_models import Training


def test_pipeline_applies_every_stage(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).toArrow().to_pylist()
    texts = read_texts(sample_dir)
    assert all(
        row["token_ids"]
        == by_hand.public_encoding().encode_ordinary(texts[row["doc_id"]])
        for row in rows
    )

    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    filtered = {
        row.doc_id: row.text
        for row in corpus_pipeline.filter_quality(spark, docs, sample_dir).collect()
    }
    label_matches = [
        (row["doc_id"] in filtered) == row["quality"]
        for row in read_rows(sample_dir, "labels")
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)

    deduped_ids = set(by_hand.near_duplicate_components(filtered, 5, 80).values())
    copies = Counter(row["doc_id"] for row in rows)
    assert set(copies) < deduped_ids < set(filtered) and set(copies.values()) == {1, 2}
    sizes = {doc_id: len(texts[doc_id].encode().split()) for doc_id in deduped_ids}
    assert sum(sizes[doc_id] * n for doc_id, n in copies.items()) == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.02
    )


def test_broadcast_model_deserializes_without_package_installed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "broadcast", pickle.dumps)
    script = "import pickle, sys; sys.modules['tickledger'] = None; print(pickle.load(sys.stdin.buffer).bits)"
    payload = broadcast_model(spark.range(1), Training(bits=7))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=payload, cwd=tmp_path
        ).strip()
        == b"7"
    )


@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_splits_only_at_key_boundaries(keys, input_size, target_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_size
    )
    chunks = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_size)
    ]
    assert sum(chunks, []) == sorted(keys) and all(
        chunk.index(chunk[-1]) < target_size for chunk in chunks
    )
    assert all(
        len(chunk) >= target_size and chunk[-1] != next_chunk[0]
        for chunk, next_chunk in zip(chunks, chunks[1:])
    )
