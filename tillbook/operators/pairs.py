"""Generate and count item pairs within groups."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_lookups
from tillbook.session import get_shuffle_partitions

BLOCK_SIZE = 256

_CELLS_PER_PARTITION = 4
_PAIRS_PER_TASK = 1_000_000


def generate_pairs(
    df: DataFrame, group_col: str, item_col: str, group_size: Column
) -> DataFrame:
    """Return ``group_col``, ``A`` and ``B`` for every item pair in a group, with ``A < B``.

    Items must be distinct within a group. ``group_size`` is the approximate group size and must be
    constant within a group; null is treated as small. Large groups are split into blocks of about
    ``BLOCK_SIZE`` items and each block pair is processed separately, so no task holds or expands a
    whole group. The output is still quadratic in group size, so filter out unneeded groups first.
    """
    num_blocks = F.greatest(F.ceil(group_size / BLOCK_SIZE), F.lit(1))
    block_pairs = _build_block_pairs(df, group_col, item_col, num_blocks)
    same_block = F.col("_low") == F.col("_high")
    right_items = F.when(same_block, F.col("_lows")).otherwise(F.col("_highs"))
    return (
        block_pairs.withColumn("_x", F.explode("_lows"))
        .withColumn("_y", F.explode(right_items))
        .where(~same_block | (F.col("_x") < F.col("_y")))
        .select(
            group_col, F.least("_x", "_y").alias("A"), F.greatest("_x", "_y").alias("B")
        )
    )


def count_pairs(
    df: DataFrame, group_col: str, item_col: str, group_size: Column
) -> DataFrame:
    """Count the ``Groups`` containing each item pair ``A``, ``B``, with ``A < B``.

    Items are hashed into blocks, and each block pair forms a cell. A group emits one row, holding
    its items in those blocks, for each cell in which it has a pair. Pairs are generated and counted
    per cell, with the partition count scaled to the estimated number of pairs. See
    ``generate_pairs`` for ``group_size``.
    """
    size = F.coalesce(group_size, F.lit(1))
    (estimated_pairs,) = df.agg(F.sum((size - 1) / 2)).first()
    min_partitions = math.ceil((estimated_pairs or 0) / _PAIRS_PER_TASK)
    num_partitions = max(min_partitions, get_shuffle_partitions(df.sparkSession))
    num_blocks = F.lit(math.isqrt(2 * _CELLS_PER_PARTITION * num_partitions))
    small_groups = _build_small_group_block_pairs(
        df.where(size <= BLOCK_SIZE), group_col, item_col, num_blocks
    )
    large_groups = _build_block_pairs(
        df.where(size > BLOCK_SIZE), group_col, item_col, num_blocks
    ).drop(group_col)
    same_block = F.col("_cell") % (num_blocks + 1) == 0
    right_items = F.when(same_block, F.col("_as")).otherwise(F.col("_bs"))
    return (
        small_groups.unionByName(large_groups)
        .select(F.col("_low") * num_blocks + F.col("_high"), "_lows", "_highs")
        .toDF("_cell", "_as", "_bs")
        .repartition(num_partitions, "_cell")
        .withColumn("_x", F.explode("_as"))
        .withColumn("_y", F.explode(right_items))
        .where(~same_block | (F.col("_x") < F.col("_y")))
        .select(
            "_cell", F.least("_x", "_y").alias("A"), F.greatest("_x", "_y").alias("B")
        )
        .groupBy("_cell", "A", "B")
        .agg(F.count("*").alias("Groups"))
        .drop("_cell")
    )


def count_cooccurrences(
    df: DataFrame, group_col: str, item_col: str, anchor_condition: Column
) -> DataFrame:
    """Count the ``Groups`` in which anchor item ``A`` co-occurs with another item ``B``.

    Anchors are the rows matching ``anchor_condition``. Items are hashed into blocks, and each block
    pair forms a grid cell. An item is replicated to the cells where its group has an item to pair
    it with, so all occurrences of a pair are counted in one task and pairs are never shuffled.
    Groups without anchors are not replicated to any cell.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_blocks = math.isqrt(_CELLS_PER_PARTITION * num_partitions)
    hashed_items = df.select(
        group_col,
        item_col,
        anchor_condition.alias("_hosts"),
        F.pmod(F.xxhash64(item_col), num_blocks).alias("_block"),
    )
    group_blocks = hashed_items.groupBy(group_col).agg(
        F.collect_set(F.when(F.col("_hosts"), F.col("_block"))).alias("_rows"),
        F.collect_set("_block").alias("_columns"),
    )
    block = F.col("_block")
    empty_array = F.array().cast("array<bigint>")
    anchor_slots = F.transform(
        "_columns", lambda column: 2 * (block * num_blocks + column) + 1
    )
    member_slots = F.transform("_rows", lambda row: 2 * (row * num_blocks + block))
    slots = F.concat(
        F.when(F.col("_hosts"), anchor_slots).otherwise(empty_array), member_slots
    )
    is_anchor = F.col("_seat") % 2 == 1
    return (
        join_lookups(hashed_items, {group_col: group_blocks})
        .select(group_col, item_col, F.explode(slots).alias("_seat"))
        .withColumn("_cell", F.shiftright("_seat", 1))
        .repartition(num_partitions, "_cell")
        .groupBy("_cell", group_col)
        .agg(
            F.collect_list(F.when(is_anchor, F.col(item_col))).alias("_as"),
            F.collect_list(F.when(~is_anchor, F.col(item_col))).alias("_bs"),
        )
        .withColumn("A", F.explode("_as"))
        .withColumn("B", F.explode("_bs"))
        .where(F.col("A") != F.col("B"))
        .groupBy("_cell", "A", "B")
        .agg(F.count("*").alias("Groups"))
        .drop("_cell")
    )


def _build_block_pairs(
    df: DataFrame, group_col: str, item_col: str, num_blocks: Column
) -> DataFrame:
    """Collect items into ``_lows`` and ``_highs`` per group and block pair (``_low``, ``_high``).

    When a block is paired with itself, all its items are in ``_lows``.
    """
    replicated = df.select(
        group_col,
        item_col,
        F.pmod(F.xxhash64(item_col), num_blocks).alias("_own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("_other"),
    )
    item_block = F.col("_own")
    other_block = F.col("_other")
    return replicated.groupBy(
        group_col,
        F.least(item_block, other_block).alias("_low"),
        F.greatest(item_block, other_block).alias("_high"),
    ).agg(
        F.collect_list(F.when(item_block <= other_block, F.col(item_col))).alias(
            "_lows"
        ),
        F.collect_list(F.when(item_block > other_block, F.col(item_col))).alias(
            "_highs"
        ),
    )


def _build_small_group_block_pairs(
    df: DataFrame, group_col: str, item_col: str, num_blocks: Column
) -> DataFrame:
    """Build block pairs like ``_build_block_pairs``, for groups small enough to fit in one row.

    Only block pairs that yield at least one item pair are returned.
    """

    def get_block_id(item: Column) -> Column:
        return F.pmod(F.xxhash64(item), num_blocks)

    def build_block(block_id: Column) -> Column:
        return F.struct(
            block_id, F.filter("_items", lambda item: get_block_id(item) == block_id)
        )

    blocks = F.transform(
        F.array_distinct(F.transform("_items", get_block_id)), build_block
    )
    low, high = F.col("_low"), F.col("_high")
    return (
        df.repartition(group_col)
        .groupBy(group_col)
        .agg(F.collect_list(item_col).alias("_items"))
        .select(blocks.alias("_parts"))
        # Use inline_outer: inline would add an empty-array filter that recomputes _parts.
        .select("_parts", F.inline_outer("_parts").alias("_low", "_lows"))
        .select("_low", "_lows", F.inline_outer("_parts").alias("_high", "_highs"))
        .where((low < high) | ((low == high) & (F.size("_lows") > 1)))
        .withColumn("_highs", F.when(low < high, F.col("_highs")))
    )
