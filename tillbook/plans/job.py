"""End-to-end job: build seven tables and four reports from order, customer and product files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import catalog
from tillbook.functions.money import cast_decimals_to_double
from tillbook.plans import stages
from tillbook.plans.checks import Check, log_failures, run_checks
from tillbook.plans.counted import aggregate_lines
from tillbook.plans.reports import (
    REPORTS,
    sort_by_profit_desc,
    profit_report,
    build_report_sql,
    report_totals,
    build_combined_reports,
    table_name,
)
from tillbook.schemas import with_reporting_names
from tillbook.sources.raw_tables import build_file_load_report, register_files
from tillbook.storage.workspace import materialize


@dataclass(frozen=True)
class JobResult:
    """A run's outputs besides its views: the file load report, aggregate and check results."""

    files: DataFrame
    aggregate: DataFrame
    checks: list[Check]

    @property
    def passed(self) -> bool:
        """Whether all acceptance checks passed."""
        return all(check.passed for check in self.checks)

    def reports(self) -> dict[str, DataFrame]:
        """Return the four reports keyed by name, each sorted by descending profit."""
        return {report: profit_report(self.aggregate, report) for report in REPORTS}

    def all_reports(self) -> DataFrame:
        """Return all four reports in one DataFrame, sorted by ``Report`` and descending profit."""
        return cast_decimals_to_double(build_combined_reports(self.aggregate)).orderBy(
            "Report", F.desc("Profit")
        )


def run_job(
    spark: SparkSession,
    orders_path: str,
    customers_path: str,
    products_path: str,
    *,
    infer_types: bool = False,
    counted: bool = False,
) -> JobResult:
    """Drop the previous run's views, load the three sources, then build and check the stages.

    Invalid files are reported and skipped without failing the run. ``infer_types`` enables type
    inference for the raw customer and product columns that no report uses. See ``build_aggregate``
    for ``counted``.
    """
    reset(spark)
    loads = register_files(
        spark, orders_path, customers_path, products_path, infer_types=infer_types
    )
    enriched = build_enriched(loads["orders"].positioned_records())
    aggregate = build_aggregate(spark, enriched, store=True, counted=counted)
    checks = run_checks(spark)
    log_failures(*checks)
    return JobResult(build_file_load_report(loads), aggregate, checks)


def reset(spark: SparkSession, *, stored: bool = False) -> None:
    """Drop the stage and report views and, if ``stored``, persistent tables of the same names."""
    drop = catalog.drop_stored if stored else catalog.drop
    drop(spark, [*map(table_name, REPORTS), *stages.STAGES])


def build_enriched(raw_orders: DataFrame) -> DataFrame:
    """Register the three enriched stages from ``raw_orders`` and the session's other raw tables.

    The orders are passed in because they may include a file position that the view omits.
    Returns ``enriched_orders`` with ``ORDER_YEAR``, which is also omitted from its view.
    """
    spark = raw_orders.sparkSession
    catalog.register_view(
        stages.enrich_customers(spark.table("raw_customers")), "enriched_customers"
    )
    catalog.register_view(
        stages.enrich_products(spark.table("raw_products")), "enriched_products"
    )
    dimensions = map(spark.table, ["enriched_customers", "enriched_products"])
    enriched = stages.enrich_orders(raw_orders, *dimensions, stages.ORDER_YEAR)
    catalog.register_view(enriched.drop(stages.ORDER_YEAR), "enriched_orders")
    return enriched


def build_aggregate(
    spark: SparkSession,
    enriched: DataFrame | None = None,
    *,
    store: bool = False,
    counted: bool = False,
) -> DataFrame:
    """Register ``profit_aggregate`` and the four report views built on it.

    Returns the aggregate with exact totals and a ``Lines`` count per group.

    The stages are views, so each report would recompute the joins; ``store`` materializes the
    aggregate once for reuse. The input defaults to the ``enriched_orders`` view, but passing the
    result of ``build_enriched`` shuffles less data. When duplicate ids cause excessive join
    fan-out, ``counted`` computes the same totals by weighting rows with duplicate counts.
    """
    if counted:
        dimensions = map(spark.table, ["enriched_customers", "enriched_products"])
        aggregate = aggregate_lines(
            with_reporting_names(spark.table("raw_orders")), *dimensions
        )
    else:
        enriched = spark.table("enriched_orders") if enriched is None else enriched
        aggregate = stages.aggregate_profit(enriched)
    if store:
        aggregate = materialize(aggregate, "profit-aggregate")
    catalog.register_view(aggregate.drop("Lines"), "profit_aggregate")
    for report in REPORTS:
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {table_name(report)} AS {build_report_sql(report)}"
        )
    return aggregate


def build_validated_report(aggregate: DataFrame, report: str) -> DataFrame:
    """Build a sorted report. An empty report logs a failed check, which fails the command.

    The totals are materialized first so that the check and the sort do not each rerun the joins.
    """
    totals = materialize(report_totals(aggregate, report), table_name(report))
    log_failures(Check("not_empty", table_name(report), not totals.isEmpty()))
    return sort_by_profit_desc(totals)
