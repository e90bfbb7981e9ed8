"""Test that aggregations stay correct and fast when duplicate join keys cause a large fan-out."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, sorted_rows, max_partition_share
from tests.shops import customer, line, odd_shop, product, write_shop
from tillbook.jobs import get_all_jobs
from tillbook.plans import queries, stages
from tillbook.plans.counted import account_totals

ROWS = 10_000

# These jobs aggregate the enriched orders unless called with counted=True.
LAZY_COUNT_JOBS = ("profit_aggregate", "profit_by_year", "profit_reconciliation")


@pytest.fixture(scope="module")
def copied_dir(tmp_path_factory) -> str:
    """Write a dataset whose joins fan out to a trillion rows, each with a profit of 1."""
    return write_shop(
        tmp_path_factory.mktemp("copied"),
        order_lines=[line()] * ROWS,
        customer_rows=[customer("C1", f"Name {n % 5000}") for n in range(ROWS)],
        product_rows=[product("P1", "Home", "Lamps")] * ROWS,
    )


@pytest.mark.parametrize(
    ("job", "column", "times_listed"),
    [
        ("profit_aggregate", "TotalProfit", 1),
        ("profit_by_year", "Profit", 1),
        ("profit_reconciliation", "ReportedProfit", 1),
        ("incremental_profit_refresh", "TotalProfit", 1),
        ("profit_restatement", "ProfitAfter", 1),
        ("profit_rollup", "Lines", 4),
        ("profit_cube_country_segment", "Profit", 8),
        ("approx_profit_quantiles", "Lines", 7),
        ("stream_sliding_profit", "Profit", 7),
    ],
)
def test_totals_avoid_join_fan_out(spark, copied_dir, job, column, times_listed):
    options = {"counted": True} if job in LAZY_COUNT_JOBS else {}
    (actual,) = (
        get_all_jobs()[job](spark, copied_dir, **options).agg(F.sum(column)).first()
    )
    assert actual == times_listed * ROWS**3


def test_quantiles_are_weighted_by_join_multiplicity(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        order_lines=[line(profit=-7.0)] + [line(customer_id="C2", profit=5.0)] * 700,
        customer_rows=[customer("C1", "Ann")] * 300 + [customer("C2", "Bob")],
        product_rows=[product("P1", "Home", "Lamps")],
    )
    profits = {1: -7.0, 5: -7.0, 25: -7.0, 50: 5.0, 75: 5.0, 95: 5.0, 99: 5.0}
    expected = [
        ("Home", percentile, 1000, profit) for percentile, profit in profits.items()
    ]
    assert (
        sorted_rows(get_all_jobs()["approx_profit_quantiles"](spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("job", ["profit_aggregate", "stage_row_counts"])
def test_counted_mode_matches_sql_on_edge_cases(spark, tmp_path, job):
    shop = odd_shop()
    shop["customer_rows"] += [customer("C0", name) for name in ("Ann", "Eve", None)] * 5
    assert_matches_sql(
        get_all_jobs()[job], spark, write_shop(tmp_path, **shop), counted=True
    )


def test_aggregate_uses_enriched_orders_by_default_despite_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    data_dir = write_shop(
        tmp_path,
        order_lines=[line()],
        customer_rows=[customer("C1", "Ann")] * 11,
        product_rows=[product("P1", "Home", "Lamps")],
    )
    original_enrich = stages.enrich_orders
    monkeypatch.setattr(
        stages,
        "enrich_orders",
        lambda *dfs: original_enrich(*dfs).withColumn("Profit", F.lit(2.0)),
    )
    assert queries.profit_aggregate(spark, data_dir).first().TotalProfit == 22.0


def test_hot_key_in_both_tables_is_spread_across_partitions(
    spark, no_broadcast, no_coalescing
):
    def make_skewed_df(num_rows: int):
        customer_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 6000)
        return spark.range(num_rows).withColumn("CustomerID", customer_id)

    lines_df = make_skewed_df(30_000).withColumns(
        {"ProductID": F.lit(0), "Profit": F.lit(1.0), "Kind": F.col("id") % 200}
    )
    customers_df = make_skewed_df(6000).withColumnRenamed("id", "CustomerName")
    totals_df = account_totals(
        lines_df, customers_df, spark.range(1).toDF("ProductID"), "Kind"
    )
    assert max_partition_share(totals_df) < 1 / 4
