"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

Rows are hash-partitioned by id and embedding, so shards stay balanced even with clustered or duplicate vectors. The
index is a regular table with one row of flat arrays per shard, and can be persisted and reused. Queries are sent to
every shard in blocks, and the per-shard results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tickledger.errors import ConfigurationError
from tickledger.llm.batches import map_batches, concat_ranges, rebatch_by_key
from tickledger.llm.small_world import NO_NODE, Graph
from tickledger.llm.staging import materialize_table
from tickledger.workspace import get_shuffle_partitions

# Node `i` stores `dimensions` values starting at `vectors[i * dimensions]`, and the next `node_rows[i]` of `vec_ids`.
INDEX_SCHEMA = """
    shard long, dimensions int, degree int, vectors array<double>, node_rows array<int>, vec_ids array<long>,
    neighbours array<int>
"""
_SMALL_BLOCK, _LARGE_BLOCK = 2048, 16_384
_QUERY_BATCH_SIZE = 256


def build_index(
    embeddings: DataFrame, *, shard_rows: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build an index over `vec_id` and `embedding`, with about `shard_rows` rows per shard.

    Each node has `2 * degree` neighbours in the bottom layer, chosen from the `beam` nearest found at insertion.
    Identical vectors in a shard share a node, and duplicate rows are removed. Rows with a null id are skipped, as are
    vectors that are null, all zero, or contain a null or non-finite value. Each dimensionality gets separate graphs.
    """
    if shard_rows < 1 or degree < 2 or beam < 1:
        raise ConfigurationError(
            "shard_rows and beam must be positive, and degree at least 2"
        )
    valid_embeddings = _filter_valid_embeddings(embeddings)
    num_shards = max(1, -(-valid_embeddings.count() // shard_rows))

    def build_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard in rebatch_by_key(batches, "graph", 1):
            ids = shard["vec_id"].to_numpy()
            vectors = (
                shard["embedding"]
                .flatten()
                .to_numpy()
                .reshape(len(ids), -1)
                .astype(np.float64)
            )
            unique_vectors, node_ids = np.unique(vectors, axis=0, return_inverse=True)
            permutation = np.random.default_rng(0).permutation(len(unique_vectors))
            unique_vectors = unique_vectors[permutation]
            node_ids = permutation.argsort()[node_ids.ravel()]
            graph = Graph.build(unique_vectors, degree, beam)
            arrays = (
                unique_vectors.ravel(),
                np.bincount(node_ids),
                ids[np.lexsort((ids, node_ids))],
                graph.flat(),
            )
            yield shard["shard"][:1], [vectors.shape[1]], [degree], *(
                [values] for values in arrays
            )

    sharded = valid_embeddings.withColumn(
        "shard", pmod(xxhash64("vec_id", "embedding"), num_shards)
    )
    sharded = sharded.withColumn(
        "graph", size("embedding").cast("long") * num_shards + col("shard")
    )
    num_partitions = min(
        num_shards, get_shuffle_partitions(valid_embeddings.sparkSession)
    )
    partitioned = sharded.repartitionById(
        num_partitions, col("shard").cast("int")
    ).sortWithinPartitions("graph")
    return materialize_table(map_batches(partitioned, build_graphs, INDEX_SCHEMA))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    beam: int = 128,
    exclude_self: bool = True,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for the top `count` neighbours found for each query.

    Queries have `vec_id` and `embedding`, and are filtered and deduplicated as in `build_index`. Queries with the same
    id share one ranking. Each query is compared only with vectors of the same dimensionality, and `exclude_self` skips
    those with its own id. The score is the double-precision inner product of the original vectors, with ties broken by
    ascending `vec_id`. A wider `beam` improves recall.
    """
    if count < 1 or beam < 1:
        raise ConfigurationError("count and beam must be positive")
    queries = _filter_valid_embeddings(queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = _count_query_blocks(
        queries.count(), num_shards, index.sparkSession.sparkContext.defaultParallelism
    )

    block = pmod(xxhash64("embedding", "vec_id"), num_blocks).alias("block")
    query_blocks = queries.groupBy(block, size("embedding").alias("dimensions")).agg(
        collect_list(struct("vec_id", "embedding")).alias("queries")
    )
    num_partitions = min(
        num_shards * num_blocks, get_shuffle_partitions(index.sparkSession)
    )

    def replicate_for_join(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> DataFrame:
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        keyed = replicated.withColumn(
            "visit", col("shard") * num_blocks + col("block")
        ).drop("shard", "block")
        return keyed.repartition(num_partitions, "visit", "dimensions")

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for record in batch.to_struct_array():
                yield from _search_shard(
                    record, count, max(beam, 2 * count), exclude_self
                )

    joined = replicate_for_join(index, "block", num_blocks).join(
        replicate_for_join(query_blocks, "shard", num_shards).hint("merge"),
        ["visit", "dimensions"],
    )
    candidates = map_batches(
        joined, search_shards, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _count_query_blocks(num_queries: int, num_shards: int, cores: int) -> int:
    """Choose the block count. The index is replicated per block, so prefer large blocks unless cores would be idle."""
    blocks_for_parallelism = min(
        -(-cores // num_shards), -(-num_queries // _SMALL_BLOCK)
    )
    return max(1, blocks_for_parallelism, -(-num_queries // _LARGE_BLOCK))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = embeddings.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).distinct()


def _search_shard(
    record: pa.StructScalar, count: int, beam: int, exclude_self: bool
) -> Iterator[tuple]:
    """Yield the top `count` results from one shard for each query in one block."""
    vectors, node_rows, vec_ids, neighbours = (
        record[name].values.to_numpy()
        for name in ("vectors", "node_rows", "vec_ids", "neighbours")
    )
    vectors = vectors.reshape(len(node_rows), -1)
    graph = Graph.from_flat(vectors, record["degree"].as_py(), neighbours)
    row_offsets = np.cumsum(node_rows) - node_rows

    for start in range(0, len(record["queries"]), _QUERY_BATCH_SIZE):
        query_ids, embeddings = (
            record["queries"].values[start : start + _QUERY_BATCH_SIZE].flatten()
        )
        (
            query_ids,
            queries,
        ) = query_ids.to_numpy(), embeddings.flatten().to_numpy().reshape(
            len(query_ids), -1
        ).astype(
            np.float64
        )
        # The graph search ranks in single precision, so over-fetch candidates and rescore them exactly.
        nearest = graph.search(queries, beam)[:, : 2 * count]
        query_idx, rank_idx = np.nonzero(nearest != NO_NODE)
        node_ids = nearest[query_idx, rank_idx]
        # Sum from left to right so that identical vectors get identical scores in every shard.
        scores = np.cumsum(queries[query_idx] * vectors[node_ids], axis=1)[:, -1]

        # A node's ids are sorted, so only the first `count` can rank, plus one in case the query's own id is excluded.
        row_counts = node_rows[node_ids].clip(max=count + 1)
        query_idx = np.repeat(query_idx, row_counts)
        scores = np.repeat(scores, row_counts)
        candidate_ids = vec_ids[
            np.repeat(row_offsets[node_ids], row_counts) + concat_ranges(row_counts)
        ]
        order = np.lexsort((candidate_ids, -scores, query_idx))
        if exclude_self:
            order = order[candidate_ids[order] != query_ids[query_idx[order]]]
        top_k = order[concat_ranges(np.bincount(query_idx[order])) < count]
        yield query_ids[query_idx[top_k]], candidate_ids[top_k], scores[top_k]
