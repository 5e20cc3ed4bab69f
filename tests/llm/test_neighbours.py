"""Tests for the sharded nearest-neighbour graph index against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickledger.llm.neighbours import (
    _count_query_blocks,
    build_index,
    nearest_neighbours,
)
from tickledger.llm.small_world import NO_NODE, Graph

SCHEMA = "vec_id long, embedding array<float>"


def random_vectors(
    distribution: str, num_rows: int = 3000, dimensions: int = 48
) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(num_rows, dimensions))
    if distribution == "clusters":
        vectors = (
            0.15 * vectors
            + rng.normal(size=(25, dimensions))[rng.integers(25, size=num_rows)]
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if distribution == "one_giant":
        vectors[7] *= 1e35
    return (
        vectors * rng.lognormal(0, 0.7, (num_rows, 1))
        if distribution == "mixed_lengths"
        else vectors
    )


@pytest.mark.parametrize("shape", ["sphere", "clusters", "mixed_lengths", "one_giant"])
def test_single_graph_inner_product_search_has_high_recall(shape):
    vectors = random_vectors(shape)
    graph = Graph.from_flat(vectors, 16, Graph.build(vectors, 16, 64).flat())
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    for layer in graph.layers:
        edges = [
            (src, dst) for src, row in enumerate(layer) for dst in row if dst != NO_NODE
        ]
        assert len(edges) == len(set(edges)) and all(
            src != dst < len(layer) for src, dst in edges
        )
    exact = np.argsort(-vectors[-200:] @ vectors.T)[:, :20]
    approximate = graph.search(vectors[-200:], 128)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact, approximate)
            ]
        )
        >= 0.95
    )


def test_merges_shards_and_query_blocks_with_many_duplicate_vectors(spark):
    vectors = random_vectors("sphere", dimensions=16).astype(np.float32)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    index = build_index(df, shard_rows=700)
    shard_sizes = [size for (size,) in index.select(F.size("vec_ids")).collect()]
    assert (len(shard_sizes), sum(shard_sizes)) == (5, 3000) and max(shard_sizes) < 700

    neighbour_ids = (
        nearest_neighbours(index, df, 5)
        .orderBy("query_id", "rank")
        .toArrow()["vec_id"]
        .to_numpy()
    )
    scores = (vectors.astype(np.float64) @ vectors.T).round(10)
    np.fill_diagonal(scores, -np.inf)
    assert (
        neighbour_ids.reshape(-1, 5) == np.argsort(-scores, kind="stable")[:, :5]
    ).mean() >= 0.99


@pytest.mark.parametrize(
    "queries, shards, copies",
    [(0, 1, 1), (100, 1, 1), (10_000, 2, 4), (10_000, 50, 1), (1_000_000, 2500, 62)],
)
def test_index_is_replicated_only_to_limit_block_size_or_use_all_cores(
    queries, shards, copies
):
    assert _count_query_blocks(queries, shards, cores=8) == copies


def test_returns_all_valid_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0] * 3),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (6, None),
        (7, [0.0, -0.0]),
        (8, [9.0, None]),
        (9, [9.0, float("nan")]),
    ]
    colliding_columns = dict.fromkeys(["shard", "score", "rank", "block"], lit("mine"))
    df = spark.createDataFrame(valid_rows + invalid_rows, SCHEMA).withColumns(
        colliding_columns
    )
    neighbours_df = nearest_neighbours(
        build_index(df), df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), 20
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(build_index(empty_df), empty_df, 3).collect() == []
