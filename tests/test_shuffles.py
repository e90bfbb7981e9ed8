"""Test profit job shuffles when the customer and product tables are too large to broadcast."""

import random
from collections.abc import Iterator
from typing import NamedTuple

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, sorted_rows, max_partition_share
from tests.shops import customer, line, product, write_shop
from tillbook.analytics.breakdowns import build_market_cube
from tillbook.analytics.queries import profit_cube_country_segment
from tillbook.functions.money import cents, total
from tillbook.operators.joins import FILE_POSITION
from tillbook.plans.queries import (
    enriched_orders,
    profit_aggregate,
    profit_by_year,
    report_top20,
    stage_row_counts,
)
from tillbook.plans.reports import REPORTS, report_totals, build_combined_reports

pytestmark = pytest.mark.usefixtures("no_broadcast", "no_coalescing")

CUSTOMERS = 60
PRODUCTS = 50
YEARS = (2021, 2022, 2023, 2024)
LINES = CUSTOMERS * PRODUCTS * len(YEARS)


class Shuffle(NamedTuple):
    columns: list[str]
    rows: int
    size: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute the DataFrame and return each shuffle's columns and metrics, last shuffle first."""

    def walk_plan(node) -> Iterator[Shuffle]:
        if node.nodeName() == "Exchange":
            metrics = map(
                node.metrics().apply, ["shuffleRecordsWritten", "shuffleBytesWritten"]
            )
            yield Shuffle(
                list(node.schema().fieldNames()),
                *(metric.value() for metric in metrics),
            )
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def line_shuffle_columns(df: DataFrame) -> set[str]:
    """Return the columns of shuffles large enough to hold every order line in `regular_dir`."""
    return {name for s in collect_shuffles(df) if s.rows >= LINES for name in s.columns}


@pytest.fixture(scope="module")
def regular_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset in which every customer orders every product once a year."""
    return write_shop(
        tmp_path_factory.mktemp("regular-shop"),
        order_lines=[
            line(
                order_id=f"O{c}-{year}",
                order_date=f"1/3/{year}",
                customer_id=f"C{c}",
                product_id=f"P{p}",
            )
            for year in YEARS
            for c in range(CUSTOMERS)
            for p in range(PRODUCTS)
        ],
        customer_rows=[customer(f"C{c}", f"Name {c}") for c in range(CUSTOMERS)],
        product_rows=[
            product(f"P{p}", "Home", f"Kind {p % 10}") for p in range(PRODUCTS)
        ],
    )


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory) -> str:
    """Write synthetic data whose keys are null, empty, unmatched, duplicated or span cube cells."""
    customer_ids = ("C1", "C2", "", "C9", None)
    product_ids = ("P1", "P2", "", "P9", None)
    dates = "1/3/2022", "1/3/2023", "31/2/2023", None
    markets = (
        ("Norland", None),
        (None, "Norland"),
        (None, None),
        ("", ""),
        ("Norland", ""),
    )
    return write_shop(
        tmp_path_factory.mktemp("tangled-shop"),
        order_lines=[
            line(
                order_id=order,
                order_date=date,
                customer_id=c,
                product_id=p,
                profit=profit,
            )
            for c in customer_ids
            for p in product_ids
            for date in dates
            for order, profit in (
                ("C1", 1.005),
                (c, -2.675),
                (p, None),
                (date, 7.0),
                (None, 0.5),
            )
        ]
        + [line(order_id=None, order_date="1/3/2019", customer_id="C3", profit=None)],
        customer_rows=[
            *(
                customer("C1", "Ann", country=country, segment=seg)
                for country, seg in markets
            ),
            *(
                customer(c, name)
                for c, name in (("C2", "Ann"), ("", None), (None, "Bob")) * 2
            ),
            customer("C3", "", country="Sudmark"),
        ],
        product_rows=[
            product("P1", "Home", "Lamps"),
            *(product(p, None, None) for p in ("P2", "P2", None)),
            *(
                product("", *labels)
                for labels in (("Home", None), (None, "Home"), ("", ""))
            ),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        profit_cube_country_segment,
        enriched_orders,
        report_top20,
        stage_row_counts,
        profit_by_year,
    ],
)
def test_shuffle_joins_handle_null_and_duplicate_keys(spark, tangled_dir, job):
    assert_matches_sql(job, spark, tangled_dir)


def test_cube_shuffles_order_lines_without_customer_attributes(spark, regular_dir):
    shuffled_columns = line_shuffle_columns(
        profit_cube_country_segment(spark, regular_dir)
    )
    assert "Profit" in shuffled_columns
    assert not shuffled_columns & {"Country", "Segment"}


def test_cube_shuffles_each_id_once_per_cell_not_per_grouping_set(spark, regular_dir):
    shuffles = collect_shuffles(profit_cube_country_segment(spark, regular_dir))
    num_orders = num_cells = CUSTOMERS * len(YEARS)
    assert (
        max(s.rows for s in shuffles if "Segment" in s.columns)
        <= num_orders + num_cells
    )


@pytest.mark.parametrize("axes", ["a", "abc", "abcd"])
def test_distinct_counts_match_builtin_cube_when_ids_span_cells(spark, axes):
    rng = random.Random(5)
    ids = [None, *map(str, range(30))]
    rows = [
        (rng.choice(ids), rng.choice(ids[1:]), *rng.choices([None, 0, 1], k=4), 1.0, 1)
        for _ in range(400)
    ]
    base_schema = "OrderID string, CustomerID string, a int, b int, c int, d int"
    df = spark.createDataFrame(rows, f"{base_schema}, Profit double, Copies bigint")
    expected = df.cube(*axes).agg(
        F.count_distinct("OrderID"), F.count_distinct("CustomerID"), F.count("*")
    )
    assert sorted_rows(
        build_market_cube(df, list(axes)).drop("GroupedBy")
    ) == sorted_rows(expected)


def test_order_lines_are_aggregated_in_customer_join_stage(spark, regular_dir):
    num_groups = profit_aggregate(spark, regular_dir).count()
    shuffles = collect_shuffles(report_top20(spark, regular_dir))
    assert (
        max(s.rows for s in shuffles if "CustomerName" in s.columns)
        == num_groups
        < LINES
    )


def test_duplicate_lines_are_distributed_without_shuffling_file_position(
    spark, tmp_path
):
    data_dir = write_shop(
        tmp_path,
        order_lines=[line()] * LINES,
        customer_rows=[customer("C1", "Ann")],
        product_rows=[product("P1", "Home", "Lamps")],
    )
    shuffled_columns = line_shuffle_columns(enriched_orders(spark, data_dir))
    assert "Profit" in shuffled_columns and FILE_POSITION not in shuffled_columns
    assert max_partition_share(enriched_orders(spark, data_dir)) < 1 / 3


def test_combined_reports_shuffle_each_aggregate_row_once(spark):
    num_customers, num_subcats = 500, 8
    aggregate_df = spark.range(
        0, num_customers * num_subcats, numPartitions=num_subcats
    ).selectExpr(
        "2023 AS Year",
        "'Home' AS Category",
        f"string(id DIV {num_customers}) AS SubCategory",
        f"string(id % {num_customers}) AS CustomerName",
        "id AS TotalProfit",
    )
    shuffled_rows = sum(
        s.rows for s in collect_shuffles(build_combined_reports(aggregate_df))
    )
    assert shuffled_rows < 1.25 * num_customers * num_subcats


@pytest.mark.parametrize("report", REPORTS)
def test_combined_reports_keep_null_groups_separate(spark, tangled_dir, report):
    aggregate_df = spark.createDataFrame(profit_aggregate(spark, tangled_dir).toArrow())
    report_df = build_combined_reports(aggregate_df).where(F.col("Report") == report)
    expected = sorted_rows(report_totals(aggregate_df, report))
    assert sorted_rows(report_df.select(*REPORTS[report], "Profit")) == expected


@pytest.mark.parametrize("job", [profit_by_year, profit_cube_country_segment])
def test_yearly_totals_do_not_shuffle_order_date(spark, regular_dir, monkeypatch, job):
    # Skip materialization so the report keeps its full query plan.
    monkeypatch.setattr("tillbook.plans.job.materialize", lambda df, _: df)
    shuffled_columns = line_shuffle_columns(job(spark, regular_dir))
    assert "Profit" in shuffled_columns and "OrderDate" not in shuffled_columns


def test_overflow_guard_has_low_shuffle_overhead_for_typical_amounts(spark):
    lines_df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "id", "hash(id) / 1e6 AS Profit"
    )
    grouped = lines_df.groupBy(F.expr("id DIV 3"))
    (guarded,) = collect_shuffles(grouped.agg(total("Profit")))
    (unguarded,) = collect_shuffles(grouped.agg(F.sum(cents("Profit"))))
    assert guarded.size < 1.15 * unguarded.size


@pytest.mark.parametrize(("profit", "copies"), [(1e27, 1), (1e9 - 1, 10**18)])
def test_total_raises_on_cumulative_overflow(spark, profit, copies):
    rows = [(profit, copies)] * 1001 + [(0.5, 1), (None, 1)]
    lines_df = spark.createDataFrame(rows, "Profit double, Copies bigint")
    with pytest.raises(PySparkException, match="too large to add exactly"):
        lines_df.agg(total("Profit", times="Copies")).collect()
