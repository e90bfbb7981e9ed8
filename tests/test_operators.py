"""Tests for the DataFrame operators against plain Python or Spark reference implementations."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import sorted_rows, max_partition_share
from tillbook.operators import joins, ordering, picks
from tillbook.operators.components import find_connected_components
from tillbook.operators.pairs import BLOCK_SIZE, count_cooccurrences, generate_pairs
from tillbook.operators.sampling import stratified_sample


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a key-only DataFrame in which 0 and null each account for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(0, 30_000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookups_matches_plain_join(spark, no_broadcast, skewed, how):
    rows = [(0, "a"), (0, "b"), (None, "c"), (1, "d"), (5000, "e")]
    lookup_df = spark.createDataFrame(rows, "key bigint, label string")
    joined_df = joins.join_lookups(skewed, {"key": lookup_df}, how)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def test_hot_keys_are_salted_across_partitions(
    spark, no_broadcast, no_coalescing, skewed
):
    lookup_df = spark.range(1000).select(F.col("id").alias("key"), "id")
    assert set(joins.hot_keys(skewed, "key")["key"]) == {0, None}
    assert max_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_share(joins.join_lookups(skewed, {"key": lookup_df}, "left"))
        < 1 / 4
    )


def test_join_counts_salts_hot_keys_without_sampling(
    no_broadcast, no_coalescing, skewed, monkeypatch
):
    monkeypatch.delattr(joins, "hot_keys")
    counts_df = skewed.dropna().groupBy("key").count()
    joined_df = joins.join_counts(skewed, counts_df, "key")
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(counts_df, "key").collect()
    )
    assert max_partition_share(joined_df) < 1 / 4


def test_duplicate_rows_are_salted_by_file_position(
    spark, no_broadcast, no_coalescing, skewed, tmp_path
):
    skewed.coalesce(1).write.parquet(f"{tmp_path}/rows")
    stored_df = joins.with_file_position(spark.read.parquet(f"{tmp_path}/rows"))
    lookup_df = spark.range(1000).select(F.col("id").alias("key"), "id")
    assert (
        max_partition_share(joins.join_lookups(stored_df, {"key": lookup_df}, "left"))
        < 1 / 4
    )


def test_hot_key_detection_is_deterministic_near_threshold(spark):
    df = spark.range(0, 10_000, numPartitions=4).select((F.col("id") % 10).alias("key"))
    first_run, *reruns = (joins.hot_keys(df, "key")["key"] for _ in range(5))
    assert 0 < len(first_run) < 10
    assert reruns == [first_run] * 4


def test_detects_hot_keys_in_multiple_columns(skewed):
    df = skewed.withColumns(
        {"same": F.lit("x"), "unique": F.monotonically_increasing_id()}
    )
    hot_keys = joins.hot_keys(df, "key", "same", "unique")
    assert {col: set(hot_keys[col]) for col in hot_keys} == {
        "key": {0, None},
        "same": {"x"},
    }


def test_many_to_many_join_mitigates_lookup_side_skew(
    spark, no_broadcast, no_coalescing, skewed
):
    fact_df = spark.range(1000).toDF("key")
    assert max_partition_share(fact_df.join(skewed, "key")) > 1 / 2
    assert (
        max_partition_share(joins.join_many_to_many(fact_df, {"key": skewed})) < 1 / 4
    )


def test_many_to_many_join_emits_each_pair_once_with_skew_on_both_sides(
    spark, no_broadcast
):
    def make_df(id_col: str) -> DataFrame:
        key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
        return spark.range(0, 4000, numPartitions=8).select(
            key, F.col("id").alias(id_col)
        )

    assert joins.hot_keys(make_df("a"), "key")["key"]
    checksum = F.count("*"), F.sum(F.hash("a", "b"))
    joined_df = joins.join_many_to_many(make_df("a"), {"key": make_df("b")})
    assert (
        joined_df.agg(*checksum).first()
        == make_df("a").join(make_df("b"), "key").agg(*checksum).first()
    )


def test_join_lookups_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        joins.join_lookups(skewed, {"key": skewed}, "full")


def test_repeated_join_accepts_different_lookups(spark, skewed):
    with joins.repeated_join(skewed, "key") as join:
        for size in 2, 500:
            lookup_df = spark.range(size).select(F.col("id").alias("key"), "id")
            assert Counter(join(lookup_df).collect()) == Counter(
                skewed.join(lookup_df, "key").collect()
            )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [(999, leaf) for leaf in range(400, 900)] + [(2000, 2000)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    components: dict[int, set] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert sorted_rows(
        find_connected_components(spark.createDataFrame(edges))
    ) == sorted(expected)


def test_running_sums_and_row_numbers_span_range_partitions(spark):
    amounts = random.Random(2).choices(range(-50, 50), k=500)
    df = spark.createDataFrame(enumerate(amounts), "place int, amount int").repartition(
        3
    )
    summed_df = ordering.with_running_sums(df, [F.asc("place")], "amount")
    expected = enumerate(itertools.accumulate(amounts))
    assert sorted_rows(summed_df.drop("amount")) == [
        (*row, sum(amounts)) for row in expected
    ]
    numbered_df = ordering.with_row_numbers(df, [F.desc("place")], "number").drop(
        "amount"
    )
    assert sorted_rows(numbered_df) == [
        (position, 500 - position) for position in range(500)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [None, 5, 5],
        [*range(-200, 200), 63, 64],
        [0, 2, 62, 65, 127, 128, 65_535, 65_536, 65_538, 2**32 - 1, 2**32, 2**48 + 1],
        [-(2**63), -(2**63) + 2, -(2**40), -66, -64, -1, 1, 2**63 - 2, 2**63 - 1],
        random.Random(3).choices(range(-70_000, 70_000, 7), k=3000),
    ],
)
def test_finds_sequence_gaps(spark, values):
    adjacent_pairs = itertools.pairwise(sorted(set(values) - {None}))
    expected = [(low + 1, high - 1) for low, high in adjacent_pairs if high - low > 1]
    df = spark.createDataFrame([(value,) for value in values], "id bigint")
    assert sorted_rows(ordering.find_sequence_gaps(df, "id")) == expected


def test_replicate_rows_emits_all_copies_across_multiple_partitions(spark):
    counts = 1, 65_536, 65_537, 900_000
    df = spark.createDataFrame([(count,) for count in counts], "n bigint")
    result_df = ordering.replicate_rows(df, F.col("n"), "i")
    stats_df = result_df.groupBy("n").agg(
        F.count("i"), F.count_distinct("i"), F.min("i"), F.max("i")
    )
    assert sorted_rows(stats_df) == [(n, n, n, 1, n) for n in counts]
    assert (
        result_df.where("n = 900000").select(F.spark_partition_id()).distinct().count()
        > 3
    )


def test_generates_each_pair_once_for_single_and_multi_block_groups(spark):
    sizes = 1, 2, 7, BLOCK_SIZE + 44
    rows = [(size, item) for size in sizes for item in range(size)]
    df = spark.createDataFrame(rows, "size int, item int")
    expected = [
        (size, *pair)
        for size in sizes
        for pair in itertools.combinations(range(size), 2)
    ]
    assert sorted_rows(generate_pairs(df, "size", "item", F.col("size"))) == expected


def test_counts_cooccurrences_for_anchor_items_only(spark):
    rng = random.Random(4)
    groups = [
        {item: rng.random() < 0.5 for item in rng.sample(range(60), size)}
        for size in range(40)
    ]
    rows = [
        (group_id, *member)
        for group_id, group in enumerate(groups)
        for member in group.items()
    ]
    df = spark.createDataFrame(rows, "group int, item int, hosts boolean")
    expected = Counter(
        (anchor, other)
        for group in groups
        for anchor, other in itertools.permutations(group, 2)
        if group[anchor]
    )
    counts_df = count_cooccurrences(df, "group", "item", F.col("hosts"))
    assert sorted_rows(counts_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_max_and_first_row_per_key_handle_ties_and_nulls(spark):
    rows = [(1, 2, None), (1, 2, "b"), (1, 1, "z"), (1, None, "a"), (None, None, None)]
    df = spark.createDataFrame(rows, "key int, time int, label string")
    max_rows_df = picks.max_row_per_key(
        df, ["key"], ["time"], F.count("*").alias("rows")
    )
    assert sorted_rows(max_rows_df) == [(None, None, None, 1), (1, 2, "b", 4)]
    assert sorted_rows(picks.first_row_per_key(df, "key")) == [(1, 1, "z")]


def test_stratified_sample_has_exact_sizes_regardless_of_partitioning(spark):
    sizes = {None: 1, "a": 10, "b": 11, "c": 995}
    rows = [(stratum, n) for stratum, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(rows, "stratum string, n int")
    sample = sorted_rows(stratified_sample(df, ["stratum"], 10))
    quotas = {stratum: math.ceil(size / 10) for stratum, size in sizes.items()}
    assert Counter(stratum for stratum, *_ in set(sample)) == quotas
    assert all(
        weight == sizes[stratum] / quotas[stratum] for stratum, _, weight in sample
    )
    assert sorted_rows(stratified_sample(df.repartition(3), ["stratum"], 10)) == sample
    assert sorted_rows(stratified_sample(df, ["stratum"], 10, seed=1)) != sample


def test_duplicate_rows_are_sampled_independently(skewed):
    sample_df = stratified_sample(skewed.withColumn("all", F.lit(1)), ["all"], 10)
    key_counts = Counter(row.key for row in sample_df.collect())
    assert key_counts.total() == 3000
    assert 900 < key_counts[0] < 1100 and 900 < key_counts[None] < 1100
