"""Find edges between near-duplicates in different blocks of the same candidate group.

After per-block verification, most members of an oversized group either belong to its *main* cluster
or are similar to no other member. A missing edge has at least one endpoint outside the main
cluster. Shingle frequencies across all oversized groups narrow down, with no false negatives, which
of these outliers can have an edge and to which nodes:

* A text can share with another cluster only its *common* shingles, those that occur in multiple
  clusters. If it has too few to match even the smallest candidate in its group, it is pruned.
* If it has s more than the required overlap, any match must contain one of its s + 1 rarest
  (prefix filtering).

The remaining outliers are compared with the texts containing those shingles, again in blocks of
bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.bag_minhash import build_shingle_bags
from tillbook.llm.batches import Batches, map_batches, lengths_to_offsets
from tillbook.llm.documents import split_by_bloom_filter
from tillbook.llm.near_copies import NearDedupConfig, blocks_needed, verify
from tillbook.operators.joins import join_counts, join_lookups
from tillbook.storage.workspace import materialize

# Prevents floating-point error from rounding a required overlap up to the next integer.
_TOLERANCE = 1e-6


def find_cross_block_edges(
    members: DataFrame, texts: DataFrame, copies: NearDedupConfig
) -> DataFrame:
    """Return the missing edges between cluster labels, as ``Node`` and ``Root``.

    ``members`` has the ``pivot``, ``node``, ``size`` and cluster ``label`` of each member of each
    oversized group. ``texts`` maps each ``node`` to its ``text``.
    """
    bags = materialize(
        _shingle_texts(members.drop("pivot").distinct().join(texts, "node"), copies),
        "bags",
    )
    count_if_common = F.when(F.min("label") < F.max("label"), F.count("*"))
    common_shingles = (
        _explode_shingles(bags).groupBy("shingle").agg(count_if_common.alias("count"))
    )
    common_shingles = materialize(common_shingles.dropna(), "common-shingles")
    counts = (
        join_counts(_explode_shingles(bags), common_shingles, "shingle")
        .groupBy("node")
        .count()
    )
    linkable = materialize(
        _filter_linkable_nodes(members.join(counts, "node"), copies.threshold),
        "linkable",
    )
    if linkable.where("spare >= 0").isEmpty():
        return members.select("node", "label").toDF("Node", "Root").limit(0)
    groups = materialize(
        _group_by_rare_shingles(bags.join(linkable, "node"), common_shingles),
        "rare-circles",
    )
    return materialize(
        verify(_assign_block_pairs(groups, texts, copies), copies), "links"
    )


def _shingle_texts(texts: DataFrame, copies: NearDedupConfig) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            bags = build_shingle_bags(batch["text"], copies.shingle_words)
            elements = bags.occurrences().view(np.int64)
            shingle_sets = pa.ListArray.from_arrays(
                lengths_to_offsets(bags.sizes), elements
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    schema = f"{texts.drop('text').schema.toDDL()}, shingles array<long>"
    return map_batches(texts, "text", shingle_batches, schema)


def _explode_shingles(bags: DataFrame) -> DataFrame:
    return bags.withColumn("shingle", F.explode("shingles")).drop("shingles")


def _filter_linkable_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Keep nodes whose ``count`` of common shingles is high enough to form an edge.

    ``spare`` is an outlier's surplus of common shingles over the required overlap.
    """
    size, common_count = F.col("size"), F.col("count")
    eligible = materialize(members.where(common_count / size >= threshold), "able")
    group_stats = (
        eligible.groupBy("pivot", "label")
        .agg(F.sum("size").alias("total"), F.min("size").alias("size"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("total", "label"))["label"].alias("main"),
            F.min("size").alias("least"),
        )
    )
    min_match_size = F.greatest("least", threshold * size)
    min_overlap = F.ceil(
        threshold / (1 + threshold) * (size + min_match_size) - _TOLERANCE
    )
    surplus = F.when(F.col("label") != F.col("main"), common_count - min_overlap)
    return (
        join_lookups(eligible, {"pivot": group_stats})
        .where(common_count >= min_overlap)
        .groupBy("node")
        .agg(F.max(surplus).alias("spare"))
    )


def _group_by_rare_shingles(bags: DataFrame, common_shingles: DataFrame) -> DataFrame:
    """Group nodes that contain an outlier's prefix shingles; ``asks`` flags the probing outliers.

    Shingles with the same lowest probe node share a group, so a repeated passage does not create
    one group per shingle.
    """
    rarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "shingle")
    )
    probes = join_lookups(
        _explode_shingles(bags.where("spare >= 0")), {"shingle": common_shingles}
    )
    probes = (
        probes.withColumn("asks", rarity_rank <= F.col("spare") + 1)
        .where("asks")
        .drop("count")
    )
    probes = materialize(probes, "asked-shingles")
    pivots = materialize(
        probes.groupBy("shingle").agg(F.min("node").alias("pivot")), "rare-shingles"
    )
    candidates, _ = split_by_bloom_filter(_explode_shingles(bags), pivots, "shingle")
    members = probes.unionByName(candidates.withColumn("asks", F.lit(False)))
    return (
        join_lookups(members, {"shingle": pivots})
        .groupBy("pivot", "node", "label", "size")
        .agg(F.max("asks").alias("asks"))
    )


def _assign_block_pairs(
    groups: DataFrame, texts: DataFrame, copies: NearDedupConfig
) -> DataFrame:
    """Build a grid of blocks per group, hashing probe nodes to rows and all members to columns."""
    grids = groups.groupBy("pivot").agg(
        blocks_needed(copies, F.col("asks")).alias("rows"),
        blocks_needed(copies).alias("columns"),
    )
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    row, column = (F.pmod(F.xxhash64("node"), count) for count in (n_rows, n_columns))
    column_blocks = F.sequence(column, n_rows * n_columns - 1, n_columns)
    row_blocks = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    blocks = F.when(F.col("asks"), F.array_union(column_blocks, row_blocks)).otherwise(
        column_blocks
    )
    return (
        join_lookups(groups, {"pivot": grids})
        .join(texts, "node")
        .select("pivot", F.explode(blocks).alias("block"), "label", "text")
    )
