"""End-to-end tests for the profit job, including quality checks, views and publishing."""

import json
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.files import as_folder, to_order_record, sum_profits, read_records, workbook
from tests.shops import append_rows, small_shop, write_shop
from tillbook import catalog, cli
from tillbook.plans import publish, queries, stages
from tillbook.plans.job import reset, run_job
from tillbook.plans.reports import REPORTS, table_name
from tillbook.plans.stages import STAGES
from tillbook.quality.queries import profit_reconciliation
from tillbook.schemas import REQUIRED_CUSTOMER_HEADERS
from tillbook.sources.delivered import FileLocations
from tillbook.storage.table import Table
from tillbook.storage.workspace import get_shared_folder

# Expected reports for the small shop dataset, calculated by hand.
EXPECTED = {
    "year": [(2016, 61.01), (2017, 11.01), (None, 10.0)],
    "year_category": [
        (2016, "Furniture", 63.69),
        (2017, "Office", 10.0),
        (None, "Technology", 10.0),
        (2017, "Furniture", 1.01),
        (2016, "Technology", -2.68),
    ],
    "customer": [("Ann", 71.01), ("Bob", 11.01), ("Cy", None)],
    "customer_year": [
        ("Ann", 2016, 61.01),
        ("Ann", 2017, 10.0),
        ("Bob", None, 10.0),
        ("Bob", 2017, 1.01),
        ("Cy", 2017, None),
    ],
}


@pytest.fixture
def small_files(tmp_path) -> FileLocations:
    """Write the small shop dataset as source files, plus one synthetic corrupt file per format."""
    shop = small_shop()
    orders_json = json.dumps([to_order_record(line) for line in shop["order_lines"]])
    sheet = [
        REQUIRED_CUSTOMER_HEADERS,
        *(list(row.values()) for row in shop["customer_rows"]),
    ]
    products_csv = "Product ID,Category,Sub-Category\n" + "".join(
        "{product_id},{category},{sub_category}\n".format(**row)
        for row in shop["product_rows"]
    )
    return FileLocations(
        as_folder(
            tmp_path, "orders", {"a.json": orders_json, "b.json": orders_json[:-9]}
        ),
        as_folder(tmp_path, "customers", {"a.xlsx": workbook(sheet), "b.xlsx": b"PK"}),
        as_folder(
            tmp_path, "products", {"a.csv": products_csv, "b.csv": products_csv[1:]}
        ),
    )


def assert_report_matches_expected(report_df, name: str) -> None:
    rows = report_df.collect()
    assert report_df.columns == [*REPORTS[name], "Profit"]
    assert sorted_rows(rows) == sorted_rows(EXPECTED[name])
    assert [row.Profit for row in rows] == [row[-1] for row in EXPECTED[name]]


def command(spark, *args) -> int:
    return cli.run(spark, cli.parse_arguments(list(map(str, args))))


def report_arguments(files: FileLocations) -> list[str]:
    return [
        "report",
        *(f"--{source}={path}" for source, path in files._asdict().items()),
    ]


def test_job_builds_tables_and_reports_idempotently(spark, small_files):
    for _ in range(2):
        result = run_job(spark, *small_files)
        assert result.passed
        assert [spark.table(stage).count() for stage in STAGES] == [9, 4, 4, 4, 4, 7, 7]
        for name, report_df in result.reports().items():
            assert_report_matches_expected(report_df, name)
    rejected_df = result.files.where("NOT Loaded").select("FileName")
    assert sorted_rows(rejected_df) == [("b.csv",), ("b.json",), ("b.xlsx",)]


def test_profit_aggregate_matches_expected_rows(spark, small_dir):
    assert sorted_rows(queries.profit_aggregate(spark, small_dir)) == [
        (None, "Technology", "Phones", "Bob", 10.0),
        (2016, "Furniture", "Chairs", "Ann", 63.69),
        (2016, "Technology", "Phones", "Ann", -2.68),
        (2017, "Furniture", "Chairs", "Bob", 1.01),
        (2017, "Furniture", "Chairs", "Cy", None),
        (2017, "Office", "Binders", "Ann", 5.0),
        (2017, "Office", "Paper", "Ann", 5.0),
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_are_sorted_by_profit_descending(spark, small_dir, name):
    assert_report_matches_expected(
        getattr(queries, table_name(name))(spark, small_dir), name
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_profit_does_not_overflow(spark, tmp_path, ansi):
    session, shop = spark.newSession(), small_shop()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    shop["order_lines"] = [shop["order_lines"][0] | {"profit": 1e17}] * 2
    for job in queries.profit_aggregate, queries.profit_by_year:
        assert (
            job(session, write_shop(tmp_path / job.__name__, **shop)).first()[-1]
            == 2e17
        )


def test_empty_report_logs_warning(spark, empty_dir, caplog):
    queries.profit_by_year(spark, empty_dir)
    assert "not_empty failed for profit_by_year" in caplog.text


def test_run_command_fails_on_empty_report(spark, empty_dir, small_dir):
    assert (
        command(spark, "run", "profit_by_year", "--data", empty_dir)
        == cli.EXIT_CHECK_FAILED
    )
    assert (
        command(spark, "run", "profit_by_year", "--data", small_dir, "--counted") == 0
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_can_be_queried_with_sql(spark, small_dir, name):
    assert_report_matches_expected(
        queries.adhoc_sql_over_views(spark, small_dir, f"TABLE {table_name(name)}"),
        name,
    )


def test_reconciliation_detects_rows_dropped_during_enrichment(
    spark, small_dir, monkeypatch
):
    original_enrich = stages.enrich_orders
    monkeypatch.setattr(
        stages, "enrich_orders", lambda *dfs: original_enrich(*dfs).where("Profit > 0")
    )
    with pytest.raises(
        PySparkException, match="the report for 2016 does not reconcile"
    ):
        profit_reconciliation(spark, small_dir).collect()


def test_type_inference_does_not_change_report(spark, small_files, tmp_path):
    csv_with_price = "Product ID,Category,Sub-Category,List Price\n0012,1,2,2.5\n"
    as_folder(tmp_path, "products", {"c.csv": csv_with_price})
    for infer_types, expected_price in (False, "2.5"), (True, 2.5):
        result = run_job(spark, *small_files, infer_types=infer_types)
        added_df = spark.sql(
            "SELECT `Product ID`, `List Price` FROM raw_products"
        ).dropna()
        assert sorted_rows(added_df) == [("0012", expected_price)]
        assert_report_matches_expected(result.reports()["year"], "year")


def test_report_command_persists_full_list_of_rejected_files(
    spark, small_files, tmp_path, caplog
):
    as_folder(tmp_path, "orders", {f"cut-off-{n}.json": "[" for n in range(149)})
    assert (
        command(
            spark, *report_arguments(small_files), "--refused", tmp_path / "refused"
        )
        == 0
    )
    log_text = "\n".join(caplog.messages)
    path = re.search(
        rf"refused from {small_files.orders} are listed in (.*)", log_text
    )[1]
    assert (
        spark.read.parquet(path).count() == spark.table("refused_orders").count() == 150
    )
    assert Table(spark, f"{tmp_path}/refused").read().count() == 152


def test_reset_drops_persistent_stage_tables_only_when_requested(
    spark, small_dir, tmp_path
):
    session = spark.newSession()
    session.sql("CREATE DATABASE stored_stages")
    session.catalog.setCurrentDatabase("stored_stages")
    session.range(3).write.option("path", f"{tmp_path}/own").saveAsTable(
        "profit_aggregate"
    )
    session.sql("CREATE VIEW raw_orders AS SELECT 1 AS one")
    checks_df = queries.reset_and_check_stages(session, small_dir).select(
        "Phase", "Passed"
    )
    assert set(sorted_rows(checks_df)) == {
        ("after_reset", False),
        ("after_build", True),
    }
    reset(session)
    assert session.table("profit_aggregate").count() == 3

    reset(session, stored=True)
    assert session.catalog.listTables() == []
    assert session.read.parquet(f"{tmp_path}/own").count() == 3
    session.range(3).write.saveAsTable("raw_products")
    with pytest.raises(ValueError, match="raw_products is a managed table"):
        reset(session, stored=True)


def test_sample_reports_match_nested_loop_join(spark, sample_dir):
    customers = read_records(sample_dir, "customer_workbooks")
    products = read_records(sample_dir, "product_files")

    def find_matches(rows: list[dict], order: dict, join_key: str) -> list[dict]:
        return [
            row for row in rows if join_key in row and row[join_key] == order[join_key]
        ]

    profits = defaultdict(list)
    for order in read_records(sample_dir, "order_files"):
        year = order["Order Date"] and order["Order Date"].year
        for customer in find_matches(customers, order, "Customer ID"):
            for product in find_matches(products, order, "Product ID"):
                name = customer.get("Customer Name")
                category = product.get("Category")
                profits["year", year, None, None].append(order["Profit"])
                profits["year_category", year, category, None].append(order["Profit"])
                profits["customer", None, None, name].append(order["Profit"])
                profits["customer_year", year, None, name].append(order["Profit"])
    expected = [(*group, sum_profits(amounts)) for group, amounts in profits.items()]
    assert sorted_rows(
        queries.profit_reports_from_files(spark, sample_dir)
    ) == sorted_rows(expected)


def test_preview_returns_twenty_enriched_orders(spark, odd_dir):
    preview_counts = Counter(queries.enriched_orders_preview(spark, odd_dir).collect())
    assert preview_counts.total() == 20
    assert preview_counts <= Counter(queries.enriched_orders(spark, odd_dir).collect())


@pytest.mark.parametrize("slices", [(2, 100), (1, 2)], ids=["table ends", "slices end"])
def test_preview_returns_all_enriched_orders_when_below_limit(
    spark, small_dir, monkeypatch, slices
):
    monkeypatch.setattr(stages, "_PREVIEW_SLICES", slices)
    preview_df = queries.enriched_orders_preview(spark, small_dir)
    full_df = queries.enriched_orders(spark, small_dir)
    assert (preview_df.dtypes, sorted_rows(preview_df)) == (
        full_df.dtypes,
        sorted_rows(full_df),
    )


def test_adhoc_sql_supports_stage_views_and_parameters(spark, small_dir):
    statement = (
        "SELECT count(*) FROM raw_orders ANTI JOIN raw_customers USING (`Customer ID`)"
    )
    assert sorted_rows(queries.adhoc_sql_over_views(spark, small_dir, statement)) == [
        (2,)
    ]
    statement = "WITH a AS (FROM profit_aggregate) SELECT Year FROM a WHERE CustomerName = :name;"
    assert sorted_rows(catalog.run_query(spark, statement, {"name": "Cy"})) == [(2017,)]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT Margin FROM profit_aggregate",
        "TABLE nowhere",
        "SELEC 1",
        "DROP VIEW raw_orders",
    ],
)
def test_invalid_query_is_not_executed(spark, small_dir, statement):
    with pytest.raises(catalog.InvalidQuery):
        queries.adhoc_sql_over_views(spark, small_dir, statement)
    assert spark.catalog.tableExists("raw_orders")


def test_register_view_replaces_existing_view_and_ignores_none(spark):
    catalog.register_view(spark.range(3), "numbers")
    catalog.register_view(spark.range(0), "numbers")
    catalog.register_view(None, "numbers")
    assert spark.table("numbers").isEmpty()
    catalog.drop(spark, ["numbers", "never_registered"])
    assert not spark.catalog.tableExists("numbers")


def test_interrupted_publish_resumes_without_rewriting_completed_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "profit_report", interrupt)
        queries.publish_profit_tables(spark, small_dir, str(tmp_path))
    existing_files = set(tmp_path.rglob("*.parquet"))
    totals_df = queries.publish_profit_tables(spark, small_dir, str(tmp_path))

    assert sorted_rows(totals_df) == [
        (None, 1, 1, 10.0),
        (2016, 2, 2, 61.01),
        (2017, 4, 4, 11.01),
    ]
    added = set(tmp_path.rglob("*.parquet")) - existing_files
    assert {file.relative_to(tmp_path).parts[0] for file in added} == set(
        map(table_name, REPORTS)
    )
    for name in REPORTS:
        published_df = Table(spark, f"{tmp_path}/{table_name(name)}").read()
        assert sorted_rows(published_df) == sorted_rows(EXPECTED[name])


def test_changed_data_is_republished_and_cannot_reuse_edition(
    spark, small_dir, tmp_path
):
    source_dir = write_shop(tmp_path / "shop", **small_shop())
    target_dir = f"{tmp_path}/target"

    def publish_profit(data_dir: str, **options) -> float:
        totals_df = queries.publish_profit_tables(
            spark, data_dir, target_dir, **options
        )
        return totals_df.where("Year = 2016").first().Profit

    assert publish_profit(source_dir) == 61.01
    append_rows(source_dir, "order_lines", small_shop()["order_lines"])
    with pytest.raises(ValueError, match="edition 0"):
        publish_profit(source_dir, edition=0)
    assert [publish_profit(source_dir), publish_profit(small_dir)] == [122.02, 61.01]


def test_reconciliation_detects_inconsistent_published_tables(
    spark, small_dir, tmp_path
):
    queries.publish_profit_tables(spark, small_dir, str(tmp_path))
    aggregate_table = Table(spark, f"{tmp_path}/profit_aggregate")
    aggregate_table.replace(
        aggregate_table.read([2016]).where(F.col("TotalProfit") > 0), [2016]
    )
    with pytest.raises(PySparkException, match="disagree on the profit of year 2016"):
        publish.reconcile_published_totals(spark, str(tmp_path)).collect()


def test_report_command_prints_results_publishes_and_cleans_up(
    spark, small_files, tmp_path, capsys
):
    shared_dir = Path(get_shared_folder(spark))
    dirs_before = set(shared_dir.glob("*/*"))
    options = (
        "--stages",
        "--sql",
        "SELECT 6 * 7 AS Answer",
        "--publish",
        tmp_path,
        "--edition",
        1,
    )
    assert command(spark, *report_arguments(small_files), *options) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (*STAGES, "profit_by_customer_year", "71.01", "Answer")
    )
    assert Table(spark, f"{tmp_path}/profit_by_year").has_batch(1)
    changed_dirs = set(shared_dir.glob("*/*")) ^ dirs_before
    assert [folder.name.rpartition("-")[0] for folder in changed_dirs] == [
        "refused-files"
    ] * 3


def test_report_command_fails_on_empty_reports(spark, small_files):
    files = small_files._replace(orders=f"{small_files.orders}/b.json")
    assert command(spark, *report_arguments(files)) == cli.EXIT_CHECK_FAILED


def test_run_command_forwards_job_specific_options(spark, small_dir, tmp_path):
    output = tmp_path / "dormant"
    options = "--data", small_dir, "--since", "2017-06-06", "--output", output
    assert command(spark, "run", "dormant_products", *options) == 0
    assert sorted_rows(spark.read.parquet(str(output)).select("ProductID")) == [
        ("P1",),
        ("P2",),
    ]
    options = "--data", small_dir, "--statement", "SELECT nothing"
    assert (
        command(spark, "run", "adhoc_sql_over_views", *options)
        == cli.EXIT_INVALID_QUERY
    )
