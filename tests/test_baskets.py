"""Test that basket analyses stay exact when baskets are too large to enumerate all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, sorted_rows
from tests.shops import line, write_shop
from tillbook.analytics import centrality, queries
from tillbook.analytics.baskets import Baskets
from tillbook.sources.delivered import SourceCatalog


@pytest.fixture(scope="module")
def basket_dir(tmp_path_factory) -> str:
    rng = random.Random(5)
    sizes = [1, 2, 3] * 40 + [6] * 80 + [40, 50, 60, 70, 80] + [260, 270] * 50
    lines = [
        line(order_id=f"O{order}", product_id=f"P{item}")
        for order, size in enumerate(sizes)
        for item in rng.sample(range(400 if size > 100 else 520), size)
    ]
    return write_shop(tmp_path_factory.mktemp("baskets"), order_lines=lines)


def random_baskets(spark, count: int, size: int, catalogue: int) -> Baskets:
    order = F.expr(f"id div {size}")
    item = F.pmod(F.xxhash64("id"), catalogue)
    return Baskets.of(
        spark.range(count * size).select(order, item).toDF("OrderID", "ProductID")
    )


def largest_shuffle(df: DataFrame) -> int:
    """Execute `df` and return its largest shuffle's record count, excluding cached subplans."""

    def get_max_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return get_max_shuffle_records(node.plan())
        num_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return max(
            [
                num_records,
                *(
                    get_max_shuffle_records(children.apply(i))
                    for i in range(children.size())
                ),
            ]
        )

    df.collect()
    return get_max_shuffle_records(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )


@pytest.mark.parametrize(
    "job", [queries.product_pair_affinity, queries.product_copurchase_rank]
)
def test_large_overlapping_baskets_match_reference_sql(spark, basket_dir, job):
    assert_matches_sql(job, spark, basket_dir)


@pytest.mark.parametrize("analysis", [Baskets.frequent_pairs, Baskets.neighbour_counts])
def test_no_shuffle_between_pair_generation_and_aggregation(
    spark, basket_dir, capsys, analysis
):
    analysis(Baskets.of(SourceCatalog(spark, basket_dir).lines())).explain()
    subplan_pattern = r"Aggregate\(keys=\[_cell#\w+, A#.*?Generate explode\(_as"
    assert (
        "Exchange"
        not in re.search(subplan_pattern, capsys.readouterr().out, re.DOTALL)[0]
    )


def test_full_catalogue_order_avoids_pair_explosion(spark):
    size = 100_000
    full_order_df = spark.range(size).select(F.lit("all"), F.col("id").cast("string"))
    small_orders_df = spark.createDataFrame(
        [(order, item) for order in "ab" for item in "78"]
    )
    baskets = Baskets.of(
        full_order_df.union(small_orders_df).toDF("OrderID", "ProductID")
    )
    assert sorted_rows(baskets.frequent_pairs()) == [("7", "8", 3, 3, 3, 1.0)]
    assert sorted_rows(baskets.neighbour_counts().groupBy("Neighbours").count()) == [
        (size - 1, size)
    ]


def test_neighbour_counts_avoid_pair_explosion_for_repeated_full_catalogue_orders(
    spark,
):
    size = 100_000
    lines_df = spark.range(5 * size).select(
        F.expr(f"id div {size}"), F.col("id") % size
    )
    neighbours_df = Baskets.of(lines_df.toDF("OrderID", "ProductID")).neighbour_counts()
    assert sorted_rows(neighbours_df.groupBy("Neighbours").count()) == [
        (size - 1, size)
    ]


def test_neighbour_counts_do_not_shuffle_pairs(spark, no_broadcast):
    baskets = random_baskets(spark, count=400, size=100, catalogue=4000)
    assert largest_shuffle(baskets.neighbour_counts()) <= 400 * 100


def test_rank_iteration_shuffle_scales_with_products_not_baskets(spark, monkeypatch):
    original_materialize = centrality.materialize
    shuffle_sizes = []

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        if purpose == "rank-scores":
            shuffle_sizes.append(largest_shuffle(df))
        return original_materialize(df, purpose)

    monkeypatch.setattr(centrality, "materialize", materialize_spy)
    centrality.copurchase_rank(
        random_baskets(spark, count=20_000, size=3, catalogue=50), 2
    )
    assert max(shuffle_sizes) <= 1000


def test_infrequent_pairs_are_pruned_before_shuffle(spark, no_broadcast):
    baskets = random_baskets(spark, count=400, size=100, catalogue=4000)
    assert largest_shuffle(baskets.frequent_pairs()) <= 400 * 100


@pytest.mark.parametrize("min_together", [3, 6])
def test_bulk_baskets_count_towards_minimum_pair_support(spark, min_together):
    rng = random.Random(6)
    orders = [rng.sample(range(500), size) for size in [300] * 6 + [40] * 100]
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_together
    ]
    lines = [
        (order_id, item) for order_id, order in enumerate(orders) for item in order
    ]
    baskets = Baskets.of(spark.createDataFrame(lines, "OrderID int, ProductID int"))
    pairs_df = baskets.frequent_pairs(min_together).select(
        "ProductA", "ProductB", "Together"
    )
    assert sorted_rows(pairs_df) == sorted(expected)
