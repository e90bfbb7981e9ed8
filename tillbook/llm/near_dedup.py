"""Near-duplicate detection using BagMinHash LSH banding and multiset similarity verification.

Two texts share an edge if the weighted Jaccard similarity of their shingles meets the threshold,
and a cluster is a connected component of that graph. No step enumerates all pairs in a bucket:

1. Identical texts are deduplicated into one *node*, and each node is assigned one bucket per band.
2. Each bucket selects a *pivot*. Buckets with the same pivot merge into a *candidate group*, so a
   text is shuffled about once rather than once per band, and every candidate pair shares a group.
3. Each group is split into blocks of bounded size. A task verifies one block plus the pivot and
   returns only the edges that span its clusters. This connects a large cluster in linear time.
4. For groups with multiple blocks, ``crowded_circles`` finds the remaining cross-block edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from tillbook.llm.batches import Batches, map_batches
from tillbook.llm.crowded_circles import find_cross_block_edges
from tillbook.llm.documents import (
    digest,
    document_key,
    deduplicate_groups,
    split_by_bloom_filter,
    text_or_empty,
)
from tillbook.llm.near_copies import NearDedupConfig, blocks_needed, verify
from tillbook.operators.components import find_connected_components
from tillbook.operators.joins import join_counts, join_lookups
from tillbook.storage.workspace import materialize


def find_near_duplicates(
    docs: DataFrame, copies: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` and ``kept``.

    A text with fewer words than a shingle matches only texts with the same words, so null, empty
    and blank texts form one cluster. Duplicate rows each count towards ``class_size`` and share the
    same ``kept`` flag. A null id is kept, and used as ``class_id``, only if the cluster has no other
    id. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_clusters(docs, copies).drop("key")


def drop_near_duplicates(
    docs: DataFrame, copies: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per cluster, even if rows are fully identical."""
    duplicates = (
        _assign_clusters(docs, copies)
        .where("class_size > 1")
        .select("doc_id", "key", "kept")
    )
    return deduplicate_groups(docs, materialize(duplicates, "near-copies"))


def _assign_clusters(docs: DataFrame, copies: NearDedupConfig) -> DataFrame:
    sketches = materialize(_build_sketches(docs, copies), "sketches")
    precedence = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key")
    nodes = sketches.groupBy("digest").agg(
        F.min("number").alias("node"),
        F.min(precedence).alias("first"),
        F.count("*").alias("rows"),
        F.first("size").alias("size"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize(nodes, "nodes")
    labelled = _add_cluster_labels(
        nodes.drop("size", "buckets"), _find_components(docs, nodes, copies)
    )
    labelled = materialize(labelled, "labelled")
    clusters = labelled.groupBy("label").agg(
        F.min("first").alias("keeper"), F.sum("rows").alias("class_size")
    )
    assignments = join_lookups(labelled.select("digest", "label"), {"label": clusters})
    return join_lookups(
        sketches.select("doc_id", "key", "digest"), {"digest": assignments}
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (F.col("key") == F.col("keeper.key")).alias("kept"),
        "key",
    )


def _build_sketches(docs: DataFrame, copies: NearDedupConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            bags = build_shingle_bags(batch["text"], copies.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(bags, copies.bands * copies.band_rows), copies.bands
            )
            offsets = np.arange(len(band_keys) + 1) * copies.bands
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(bags.sizes)
            )
            yield with_size.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, band_keys.ravel())
            )

    text = text_or_empty()
    texts = docs.select(
        "doc_id", document_key(), digest(text).alias("digest"), text.alias("text")
    )
    schema = f"{texts.drop('text').schema.toDDL()}, size long, buckets array<long>"
    sketches = map_batches(texts, "text", sketch_batches, schema)
    return sketches.withColumn("number", F.monotonically_increasing_id())


def _find_components(
    docs: DataFrame, nodes: DataFrame, copies: NearDedupConfig
) -> DataFrame:
    """Return ``Node`` and ``Root`` for every node that is not the root of its cluster."""
    groups = materialize(_build_candidate_groups(nodes, copies), "circles")
    texts = materialize(
        _get_node_texts(docs, nodes.join(groups, "node", "left_semi")), "candidates"
    )
    hashed_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(hashed_block)
    block_members = groups.join(texts, "node").select(
        "pivot", F.explode(blocks).alias("block"), F.col("node").alias("label"), "text"
    )
    roots = find_connected_components(verify(block_members, copies))
    multi_block_groups = groups.where("blocks > 1")
    if multi_block_groups.isEmpty():
        return roots
    multi_block_groups = materialize(
        _add_cluster_labels(multi_block_groups.drop("blocks"), roots), "crowd"
    )
    edges = find_cross_block_edges(multi_block_groups, texts, copies)
    return roots if edges.isEmpty() else find_connected_components(roots.union(edges))


def _build_candidate_groups(nodes: DataFrame, copies: NearDedupConfig) -> DataFrame:
    """Return ``pivot``, ``node``, ``size`` and the group's ``blocks`` for each group member.

    A bucket's pivot is the member whose shared buckets have the largest total size across all
    bands. Among near-duplicates, this is the one closest to the original text.
    """
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    members = join_counts(
        split_by_bloom_filter(node_buckets, shared_buckets, "bucket")[0],
        shared_buckets,
        "bucket",
    )
    members = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    members = materialize(members.drop("count"), "members")
    pivot = F.max(F.struct("company", "node"))["node"]
    pivots = members.groupBy("bucket").agg(pivot.alias("pivot"))
    groups = (
        join_lookups(members, {"bucket": pivots})
        .select("pivot", "node", "size")
        .distinct()
    )
    groups = materialize(groups, "circles")
    block_counts = groups.groupBy("pivot").agg(blocks_needed(copies).alias("blocks"))
    return join_lookups(groups, {"pivot": block_counts})


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``text`` for the given nodes."""
    node_keys = nodes.select("node", "digest", "first.doc_id")
    candidate_docs, _ = split_by_bloom_filter(
        docs.select("doc_id", text_or_empty().alias("text")), node_keys, "doc_id"
    )
    distinct_texts = candidate_docs.withColumn(
        "digest", digest(F.col("text"))
    ).dropDuplicates(["digest"])
    return distinct_texts.join(node_keys, "digest").select("node", "text")


def _add_cluster_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``label`` column holding the root of each node's cluster."""
    joined = nodes.join(roots.toDF("node", "label"), "node", "left")
    return joined.withColumn("label", F.coalesce("label", "node"))
