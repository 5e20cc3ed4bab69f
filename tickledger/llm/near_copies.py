"""Near-deduplication using HyperMinHash, with every match verified against the full shingle sets.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further cost.
2. Nodes that match on a band of registers share an LSH *bucket*. Pairs whose collision-corrected Jaccard estimate is
   high enough for a possible match are grouped into candidate *clusters* (the `family` column).
3. The texts in each cluster are compared exactly, and the verified edges define the connected components.

Tasks emit spanning stars instead of all pairs. Buckets and clusters too large for one task are split, not truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tickledger.errors import ConfigurationError
from tickledger.llm.batches import (
    to_list_array,
    flatten_binary_array,
    map_batches,
    text_bytes,
    rebatch_by_key,
)
from tickledger.llm.components import EDGE_SCHEMA, connected_components, spanning_stars
from tickledger.llm.documents import (
    DOCUMENT_TYPE,
    document_key,
    select_documents,
    join_document_results,
)
from tickledger.llm.hyperminhash import (
    BUCKETS,
    Banding,
    estimate_jaccard,
    shingle_hashes,
    compute_sketches,
)
from tickledger.llm.staging import Stage, staging, materialize_table
from tickledger.operators.keyed import lookup
from tickledger.workspace import get_shuffle_partitions

_SKETCH_BATCH_SIZE = 4096
_SHINGLES_PER_BLOCK = 1 << 19
_SHINGLE_BATCH_SIZE = 4096
# Above this many unresolved blocks, prefix filtering a cluster is cheaper than replicating each text to every block.
_OPEN_BLOCKS_THRESHOLD = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two texts match if the Jaccard index of their shingle sets is at least `similarity`.

    A shingle is `shingle_words` consecutive words. Each of the two sketch filters has a false negative rate of about
    `miss_rate` at the threshold, and a much lower one for more similar pairs. `bucket_rows` and `block_rows` limit how
    many rows a task compares at once.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-5
    bucket_rows: int = 128
    block_rows: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bucket_rows, self.block_rows) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ConfigurationError(
                "Sizes must be positive, and the similarity above 0 and at most 1"
            )

    def links(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether the set sizes meet the threshold, using integers so that pairs exactly at it still match."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator


def mark_near_copies(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's smallest `doc_id`) and `kept` (whether the row has that id).

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle counts as a single
    shingle. Null and blank texts have no shingles and never match. Duplicate rows get the same result, and
    `component_id` is null only if no document in the connected component has an id.
    """
    return join_document_results(docs, _find_duplicate_components(docs, likeness))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document that `mark_near_copies` flags as `kept`, with the columns of `docs`."""
    return select_documents(
        docs, _find_duplicate_components(docs, likeness).filter("kept")
    )


def _find_duplicate_components(
    docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    texts = docs.select(document_key(), text_bytes().alias("bytes"))
    banding = Banding.for_similarity(likeness.similarity, likeness.miss_rate)
    with staging(docs.sparkSession) as stage:
        sketches = stage(_build_sketches(texts, likeness, banding))
        representative_cols = (
            any_value(name).alias(name)
            for name in ("document", "n_shingles", "registers", "buckets")
        )
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        by_digest = by_digest.agg(
            F.min("document.doc_id").alias("first_id"),
            count("*").alias("rows"),
            *representative_cols,
        )
        # Node ids are nondeterministic, but they are materialized once and the result does not depend on their values.
        nodes = stage(by_digest.withColumn("node", monotonically_increasing_id()))

        clusters = connected_components(
            _find_candidate_edges(nodes, banding, likeness.bucket_rows, stage), stage
        )
        candidates = nodes.select("node", "document", "n_shingles").join(
            clusters.toDF("node", "family"), "node"
        )
        members = lookup(texts, stage(candidates), ["document"], spread_by=None).drop(
            "document"
        )
        components = _verify_components(
            stage(members.dropDuplicates(["node"])), likeness, stage
        )

        # Documents with no exact or near duplicates do not need a label.
        duplicates = nodes.join(components, "node", "left").filter(
            "rows > 1 OR component IS NOT NULL"
        )
        duplicates = stage(
            duplicates.select(
                "digest", "first_id", coalesce("component", "node").alias("component")
            )
        )
        min_ids = stage(
            duplicates.groupBy("component").agg(F.min("first_id").alias("label"))
        )
        labels = stage(
            lookup(duplicates, min_ids, ["component"], spread_by="digest").select(
                "digest", "label"
            )
        )
        documents = sketches.select("document", "n_shingles", "digest").distinct()
        labelled = lookup(
            documents, labels, ["digest"], spread_by="document", how="left"
        )
        component_id = coalesce("label", "document.doc_id")
        is_canonical = component_id.eqNullSafe(col("document.doc_id"))
        return materialize_table(
            labelled.select(
                "document",
                "n_shingles",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def _build_sketches(
    texts: DataFrame, likeness: SimilarityConfig, banding: Banding
) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in filter(len, batches):
            shingle_sets = [
                shingle_hashes(text, likeness.shingle_words)
                for text in batch["bytes"].to_pylist()
            ]
            registers = compute_sketches(shingle_sets)
            band_keys = banding.keys(registers)
            digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
            register_bytes = [row.tobytes() for row in registers]
            yield batch["document"], list(
                map(len, shingle_sets)
            ), digests, register_bytes, to_list_array(
                band_keys.ravel(), map(len, band_keys)
            )

    schema = f"document {DOCUMENT_TYPE}, n_shingles long, digest binary, registers binary, buckets array<long>"
    return map_batches(texts, sketch_texts, schema)


def _find_candidate_edges(
    nodes: DataFrame, banding: Banding, bucket_rows: int, stage: Stage
) -> DataFrame:
    """Return edges that connect, directly or transitively, every pair of nodes that passes the sketch filters."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("leader")
    )
    leader = when(col("size") > bucket_rows, col("leader")).alias("leader")
    collisions = lookup(
        entries,
        stage(bucket_sizes.filter("size > 1").select("bucket", leader)),
        ["bucket"],
        spread_by="node",
    )
    small_buckets = collect_list(when(isnull("leader"), col("bucket"))).alias("small")
    by_node = stage(
        collisions.groupBy("node").agg(
            small_buckets, collect_list("leader").alias("leaders")
        )
    )

    def find_candidate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_key(batches, "bucket", _SKETCH_BATCH_SIZE):
            bucket_ids, node_ids, sizes = (
                batch[name].to_numpy() for name in ("bucket", "node", "n_shingles")
            )
            registers = (
                flatten_binary_array(batch["registers"])[0]
                .view(np.uint16)
                .reshape(-1, BUCKETS)
            )
            pairs, offset = [np.empty((2, 0), np.int64)], 1
            while len(
                left := np.flatnonzero(bucket_ids[offset:] == bucket_ids[:-offset])
            ):
                right, offset = left + offset, offset + 1
                estimate = estimate_jaccard(
                    registers[left], registers[right], sizes[left], sizes[right]
                )
                pairs.append(
                    node_ids[
                        np.stack([left, right])[:, estimate >= banding.min_estimate]
                    ]
                )
            yield spanning_stars(*np.hstack(pairs))

    sketches = nodes.select("node", "n_shingles", "registers").join(
        by_node.select("node", "small"), "node"
    )
    bucketed = sketches.select(
        explode("small").alias("bucket"), "node", "n_shingles", "registers"
    )
    # Oversized buckets skip pairwise comparison here, and their nodes go into one cluster. A matching pair with no
    # small bucket in common shares `min_bands` oversized ones, which excludes the many texts that share only boilerplate.
    oversized_bucket_nodes = by_node.filter(size("leaders") >= banding.min_bands)
    star_edges = oversized_bucket_nodes.select(
        "node", explode(array_distinct("leaders")).alias("other")
    )
    return (
        map_batches(
            _repartition_and_sort(bucketed, "bucket"), find_candidate_pairs, EDGE_SCHEMA
        )
        .unionByName(star_edges)
        .distinct()
    )


def _verify_components(
    members: DataFrame, likeness: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return `node` and `component` based on exact comparison within each candidate cluster (`family`).

    Each cluster is hash-partitioned into blocks, and every block is compared with the first. This fully resolves
    single-block clusters and connects most of a large group of near duplicates in linear time. Only nodes still outside
    the cluster's largest component are then compared with all others, so no match is missed. If many such nodes remain,
    as with pages generated from one template, the cluster is first split by prefix filtering on its rare shingles.
    """
    large_clusters = stage(
        members.groupBy("family")
        .agg(ceil(_required_blocks(likeness)).alias("blocks"))
        .filter("blocks > 1")
    )
    with_blocks = lookup(
        members, large_clusters, ["family"], spread_by="node", how="left"
    ).fillna({"blocks": 1})
    with_blocks = with_blocks.withColumns(
        {"block": _assign_hash_block("blocks"), "open_blocks": lit(1)}
    )
    edges = stage(_compare_blocks(with_blocks, likeness))
    if large_clusters.isEmpty():
        roots = edges.select(col("other").alias("node"), "other").distinct()
        return edges.union(roots).toDF("node", "component")

    components = connected_components(edges, stage)
    labelled = lookup(
        members,
        large_clusters.select("family"),
        ["family"],
        spread_by="node",
        how="left_semi",
    )
    labelled = labelled.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    unresolved = stage(_find_unresolved_clusters(labelled, likeness))
    fragmented = unresolved.filter(col("open_blocks") > _OPEN_BLOCKS_THRESHOLD).select(
        "family"
    )
    if not fragmented.isEmpty():
        to_split = stage(
            lookup(labelled, fragmented, ["family"], spread_by="node", how="left_semi")
        )
        reclustered = stage(
            to_split.drop("family").join(
                _split_clusters_by_prefix_filter(to_split, likeness, stage), "node"
            )
        )
        labelled = lookup(
            labelled, fragmented, ["family"], spread_by="node", how="left_anti"
        ).unionByName(reclustered)
        unresolved = stage(_find_unresolved_clusters(labelled, likeness))

    with_blocks = lookup(labelled, unresolved, ["family"], spread_by="node")
    in_largest_component = col("component") == col("bulk")
    block = when(
        in_largest_component, col("open_blocks") + _assign_hash_block("closed")
    ).otherwise(_assign_hash_block("open_blocks"))
    with_blocks = with_blocks.withColumns(
        {"block": block, "blocks": col("open_blocks") + col("closed")}
    )
    return connected_components(
        _compare_blocks(with_blocks, likeness).union(components), stage
    )


def _find_unresolved_clusters(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the clusters that have more than one component.

    `bulk` is the largest component, `closed` is its block count, and `open_blocks` is the block count of the rest.
    """
    loads = members.groupBy("family", "component").agg(
        _required_blocks(likeness).alias("load")
    )
    open_blocks = when(count("*") > 1, ceil(F.sum("load") - F.max("load"))).otherwise(0)
    cluster_stats = loads.groupBy("family").agg(
        max_by("component", "load").alias("bulk"),
        open_blocks.alias("open_blocks"),
        ceil(F.max("load")).alias("closed"),
    )
    return cluster_stats.filter("open_blocks > 0")


def _split_clusters_by_prefix_filter(
    members: DataFrame, likeness: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Split clusters by prefix filtering (Xiao et al., 2008), returning each `node` and its new `family`.

    Each node's shingles are ranked by descending frequency within its cluster. The intersection size of two sets is at
    most the rank of their rarest shared shingle. A node is therefore connected to the other nodes containing a shingle
    only if that rank is high enough for a match with the smallest of them. Matching nodes always stay in the same
    cluster, and nodes omitted from the result have no matches.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in filter(len, batches):
            shingle_sets = [
                shingle_hashes(text, likeness.shingle_words)
                for text in batch["bytes"].to_pylist()
            ]
            sizes = list(map(len, shingle_sets))
            cluster_scoped_hashes = np.concatenate(shingle_sets).view(
                np.int64
            ) ^ np.repeat(batch["family"].to_numpy(), sizes)
            yield batch["node"], sizes, to_list_array(cluster_scoped_hashes, sizes)

    schema = "node long, size long, shingles array<long>"
    shingle_sets = stage(
        map_batches(members.select("node", "family", "bytes"), extract_shingles, schema)
    )
    posting_cols = "node", "size", explode("shingles").alias("shingle")
    agg_exprs = (
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.min("node").alias("other"),
    )
    shared_shingles = stage(
        shingle_sets.select(*posting_cols)
        .groupBy("shingle")
        .agg(*agg_exprs)
        .filter("holders > 1")
    )

    postings = lookup(
        _repartition_and_sort(shingle_sets, "node").select(*posting_cols),
        shared_shingles,
        ["shingle"],
        spread_by="node",
    )
    rank = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    min_union = col("size") + greatest(col("smallest") - col("rank"), lit(0))
    prefix_postings = postings.withColumn("rank", rank).filter(
        likeness.links(col("rank"), min_union)
    )
    return connected_components(
        prefix_postings.select("node", "other").distinct(), stage
    ).toDF("node", "family")


def _required_blocks(likeness: SimilarityConfig) -> Column:
    """Return the fractional number of blocks a group needs, given the per-block row and shingle limits."""
    shingle_load = least(col("n_shingles") / _SHINGLES_PER_BLOCK, lit(1.0))
    return F.sum(greatest(lit(1 / likeness.block_rows), shingle_load))


def _assign_hash_block(blocks: str) -> Column:
    return pmod(xxhash64("node"), col(blocks))


def _compare_blocks(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compare each cluster's first `open_blocks` blocks with all its `blocks`, returning matches as spanning stars."""
    num_partners = when(col("block") < col("open_blocks"), col("blocks")).otherwise(
        col("open_blocks")
    )
    replicated = members.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    block_pair_key = xxhash64(
        "family", least("block", "partner"), greatest("block", "partner")
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        star_edges = []
        for batch in rebatch_by_key(batches, "tile", 1):
            intersection = _count_shared_shingles(
                batch["bytes"].to_pylist(), likeness.shingle_words
            )
            union = (
                np.add.outer(intersection.diagonal(), intersection.diagonal())
                - intersection
            )
            pairs = np.nonzero(np.triu(likeness.links(intersection, union), 1))
            star_edges.append(
                spanning_stars(*batch["node"].to_numpy()[np.stack(pairs)])
            )
            if len(star_edges) == _SKETCH_BATCH_SIZE:
                yield tuple(np.hstack(star_edges))
                star_edges = []
        if star_edges:
            yield tuple(np.hstack(star_edges))

    return map_batches(
        _repartition_and_sort(
            replicated.select(block_pair_key.alias("tile"), "node", "bytes"), "tile"
        ),
        verify_pairs,
        EDGE_SCHEMA,
    )


def _count_shared_shingles(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return pairwise shingle intersection sizes, comparing words rather than hashes. The diagonal holds set sizes."""
    vocabulary, shingle_sets = {}, []
    for text in texts:
        words = text.lower().split()
        shingles = set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    )
                ),
            )
        )
        shingle_sets.append(
            np.array(
                [
                    vocabulary.setdefault(shingle, len(vocabulary))
                    for shingle in shingles
                ]
            )
        )
    sizes = list(map(len, shingle_sets))
    shingle_ids = np.concatenate(shingle_sets)
    row = np.repeat(np.arange(len(texts)), sizes)

    # Only shingles in multiple texts can be shared. They form the columns of a binary matrix, processed in chunks.
    is_shared = np.bincount(shingle_ids) > 1
    row = row[is_shared[shingle_ids]]
    column = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection = np.zeros((len(texts), len(texts)), np.int64)
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _SHINGLE_BATCH_SIZE):
        chunk = np.zeros(
            (len(texts), min(_SHINGLE_BATCH_SIZE, num_columns - start)), np.float32
        )
        in_chunk = (column >= start) & (column < start + _SHINGLE_BATCH_SIZE)
        chunk[row[in_chunk], column[in_chunk] - start] = 1
        intersection += (chunk @ chunk.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    return intersection


def _repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key)
