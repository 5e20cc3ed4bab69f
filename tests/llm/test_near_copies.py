"""Tests for HyperMinHash, connected components, and near-duplicate detection against an all-pairs reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import by_hand
from tests.llm.corpora import create_documents_df, replace_random_words, random_text
from tickledger.errors import ConfigurationError
from tickledger.llm import near_copies
from tickledger.llm.components import EDGE_SCHEMA, connected_components, spanning_stars
from tickledger.llm.hyperminhash import (
    Banding,
    estimate_jaccard,
    expected_collisions,
    compute_sketches,
)
from tickledger.llm.near_copies import SimilarityConfig, mark_near_copies
from tickledger.llm.staging import staging


def make_sketch_pairs(
    num_pairs: int, num_shared: int, num_unique: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(num_shared).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    left, right = (
        compute_sketches(list(np.sort(part)))
        for part in (hashes[:, num_unique:], hashes[:, :-num_unique])
    )
    return left, right, np.full(num_pairs, num_shared + num_unique)


@pytest.mark.parametrize("size", [100, 4000])
def test_collisions_between_disjoint_sets_match_expected_count(size):
    left, right, sizes = make_sketch_pairs(12_000_000 // (size + 500), 0, size)
    observed = ((left == right) & (left != 0)).sum()
    assert observed == pytest.approx(
        expected_collisions(sizes, sizes).sum(), abs=4 * observed**0.5
    )


@pytest.mark.parametrize("shared, own", [(8, 1), (80, 10), (1600, 200)])
def test_pairs_at_threshold_pass_jaccard_estimate_and_band_filters(shared, own):
    left, right, sizes = make_sketch_pairs(1000, shared, own)
    banding = Banding.for_similarity(0.8, 1e-5)
    estimates = estimate_jaccard(left, right, sizes, sizes)
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.004)
        and estimates.min() >= banding.min_estimate
    )
    assert (banding.keys(left) == banding.keys(right)).sum(
        axis=1
    ).min() >= banding.min_bands


def test_short_unrelated_texts_share_no_lsh_bucket():
    left, right, _ = make_sketch_pairs(300, 0, 3)
    band_keys = Banding.for_similarity(0.8, 1e-5).keys
    assert not (band_keys(left) == band_keys(right)).any()


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_spanning_stars_are_rooted_at_smallest_node_in_component(edges):
    nodes, roots = spanning_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = by_hand.components(list(range(-15, 16)), edges)
    assert dict(zip(nodes.tolist(), roots.tolist())) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(150)] + [(999, n) for n in range(200, 500)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    with staging(spark) as materialize:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, EDGE_SCHEMA), materialize
            ).collect()
        )
    expected = by_hand.components(
        list({node for edge in edges for node in edge}), edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


@pytest.mark.parametrize(
    "bounds", [{}, {"bucket_rows": 5, "block_rows": 16}], ids=["whole", "split"]
)
def test_large_cluster_near_threshold_matches_brute_force(spark, bounds):
    base_text = random_text(150, "base")
    passage = random_text(80, "passage")
    words = [f"w{n}" for n in range(102)]
    texts = [replace_random_words(base_text, 1 + n % 4, n) for n in range(150)]
    texts += [replace_random_words(texts[n], 4, -n) for n in range(1, 60)]
    texts += [f"{passage} {random_text(5 + n, n)}" for n in range(40)]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 2, step))
    texts += [" ".join(words), " ".join(words[:87]), " ".join(words[-86:])]
    texts = dict(zip(random.Random(0).sample(range(10**6), len(texts)), texts))

    rows = mark_near_copies(
        create_documents_df(spark, texts.items()), SimilarityConfig(3, 0.85, **bounds)
    ).collect()
    expected = by_hand.near_duplicate_components(texts, 3, 85)
    assert sorted((row.doc_id, row.component_id) for row in rows) == sorted(
        expected.items()
    )
    *_, full_id, at_threshold_id, below_threshold_id = texts
    assert (
        expected[full_id] == expected[at_threshold_id] != expected[below_threshold_id]
        and len(set(expected.values())) > 40
    )


def test_templated_pages_avoid_all_pairs_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    def make_page(name: object, num_unique_words: int) -> str:
        return " ".join(
            [f"w{n}" for n in range(172)]
            + [f"{name}-{n}" for n in range(num_unique_words)]
        )

    # With 170 shared shingles, two pages are near duplicates if they have at most 30 unique words combined.
    texts = [make_page(n, 21 + n % 3) for n in range(200)]
    texts += [
        make_page("short", 10),
        make_page("at", 20),
        *(f"{text} more" for text in texts[:5]),
    ]
    texts = dict(enumerate(texts))
    compared_counts = []
    compare_blocks = near_copies._compare_blocks

    def compare_blocks_spy(members_df, config):
        compared_counts.append(members_df.count())
        return compare_blocks(members_df, config)

    monkeypatch.setattr(near_copies, "_compare_blocks", compare_blocks_spy)
    rows = mark_near_copies(
        create_documents_df(spark, texts.items()),
        SimilarityConfig(3, 0.85, block_rows=8),
    ).collect()
    assert {
        row.doc_id: row.component_id for row in rows
    } == by_hand.near_duplicate_components(texts, 3, 85)
    assert sorted(row.doc_id for row in rows if not row.kept) == list(range(201, 207))
    assert compared_counts[0] > 190 and compared_counts[1] < 20


def test_rejects_similarity_threshold_too_low_for_sketches(spark):
    with pytest.raises(ConfigurationError):
        mark_near_copies(
            create_documents_df(spark, []), SimilarityConfig(similarity=0.01)
        )
