"""Entry points for running the profit job and its stages on a directory of source tables.

The ``counted`` option controls how the aggregate is built; see ``job.build_aggregate``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook import catalog
from tillbook.functions.money import cast_decimals_to_double
from tillbook.plans import checks, job, publish, reports, stages
from tillbook.sources.delivered import SourceCatalog
from tillbook.sources.raw_tables import register_source_tables
from tillbook.storage.fingerprints import fingerprint
from tillbook.storage.workspace import new_folder_path

# Ad hoc query not covered by the standard reports: losses by country and category.
LOSSES_BY_COUNTRY = """
    SELECT Country, Category, count(*) AS Lines, count_if(Profit < 0) AS LossLines,
           CAST(sum(CAST(Profit AS DECIMAL(38, 2))) FILTER (WHERE Profit < 0) AS DOUBLE) AS Losses
    FROM enriched_orders
    GROUP BY Country, Category
"""


def profit_reports_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on the archived files and return the four reports by descending profit.

    ``Report`` is 'year', 'year_category', 'customer' or 'customer_year', and grouping columns that
    a report does not use are null. Invalid files are logged and skipped. The seven stage tables
    remain registered for further queries.
    """
    return job.run_job(spark, *SourceCatalog(spark, data_dir).archives()).all_reports()


def enriched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, name, country and segment of every customer row.

    Registered as ``enriched_customers``. Values are not cleaned; duplicate and null ids are kept.
    """
    catalog.register_view(
        SourceCatalog(spark, data_dir).raw_customers(), "raw_customers"
    )
    catalog.register_view(
        stages.enrich_customers(spark.table("raw_customers")), "enriched_customers"
    )
    return spark.table("enriched_customers")


def enriched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, category and sub-category of every product row.

    Registered as ``enriched_products``. Values are not cleaned; duplicate and null ids are kept.
    """
    catalog.register_view(SourceCatalog(spark, data_dir).raw_products(), "raw_products")
    catalog.register_view(
        stages.enrich_products(spark.table("raw_products")), "enriched_products"
    )
    return spark.table("enriched_products")


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with customer and product attributes and profit rounded to cents.

    Registered as ``enriched_orders``. A line appears once per matching customer and product row
    combination, and is dropped if either id is unmatched. Lines with invalid dates or prices are
    kept.
    """
    job.build_enriched(register_source_tables(SourceCatalog(spark, data_dir)))
    return spark.table("enriched_orders")


def enriched_orders_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of up to twenty arbitrary enriched order lines."""
    return stages.preview_enriched(
        *SourceCatalog(spark, data_dir).sales(), reports.PREVIEW_ROWS
    )


def profit_aggregate(
    spark: SparkSession, data_dir: str, *, counted: bool = False
) -> DataFrame:
    """Return total profit by year, category, sub-category and customer name.

    Registered as ``profit_aggregate``, the source of all four reports. ``TotalProfit`` is null for
    groups in which every line's profit is null.
    """
    _build_stages(spark, data_dir, counted=counted)
    return catalog.run_query(spark, "SELECT * FROM profit_aggregate")


def profit_by_year(
    spark: SparkSession, data_dir: str, *, counted: bool = False
) -> DataFrame:
    """Return profit per year, highest first.

    Lines without a valid order date are grouped under a null year so that no profit is omitted.
    """
    return job.build_validated_report(
        _build_stages(spark, data_dir, counted=counted), "year"
    )


def profit_by_year_category(
    spark: SparkSession, data_dir: str, *, counted: bool = False
) -> DataFrame:
    """Return profit per year and product category, highest first."""
    return job.build_validated_report(
        _build_stages(spark, data_dir, counted=counted), "year_category"
    )


def profit_by_customer(
    spark: SparkSession, data_dir: str, *, counted: bool = False
) -> DataFrame:
    """Return profit per customer name, highest first.

    Ids that share a name are merged. Names are not normalized for case, whitespace or Unicode form.
    """
    return job.build_validated_report(
        _build_stages(spark, data_dir, counted=counted), "customer"
    )


def profit_by_customer_year(
    spark: SparkSession, data_dir: str, *, counted: bool = False
) -> DataFrame:
    """Return profit per customer name and year, highest first."""
    return job.build_validated_report(
        _build_stages(spark, data_dir, counted=counted), "customer_year"
    )


def report_top20(
    spark: SparkSession, data_dir: str, *, counted: bool = False
) -> DataFrame:
    """Return the top twenty rows of each report by profit.

    This is the user-facing summary. ``Place`` is the 1-based rank within each ``Report``, with ties
    broken by the grouping columns, nulls last.
    """
    return cast_decimals_to_double(
        reports.top_rows_per_report(_build_stages(spark, data_dir, counted=counted))
    )


def stage_row_counts(
    spark: SparkSession, data_dir: str, *, counted: bool = False
) -> DataFrame:
    """Return the row count of every stage and report.

    Comparing consecutive stages shows where rows are dropped or duplicated.
    """
    return checks.count_stage_rows(_build_stages(spark, data_dir, counted=counted))


def reset_and_check_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance checks after dropping the stages and again after rebuilding them.

    The checks verify that each stage exists, the aggregate can be queried and no report is empty.
    All should fail in the first ``Phase``, proving that passes in the second are not caused by
    stale state from a previous run.
    """
    job.reset(spark)
    results = [("after_reset", *check) for check in checks.run_checks(spark)]
    _build_stages(spark, data_dir, store_aggregate=True)
    results += [("after_build", *check) for check in checks.run_checks(spark)]
    columns = ["Phase", "CheckName", "Subject", "Passed"]
    return spark.createDataFrame(pa.table(list(zip(*results)), names=columns))


def adhoc_sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = LOSSES_BY_COUNTRY
) -> DataFrame:
    """Register the stage and report views, then validate and run a SQL query against them.

    A statement that is not a query or has unresolved references raises ``InvalidQuery`` without
    being executed. The default query reports losses by country and category.
    """
    _build_stages(spark, data_dir)
    return catalog.run_query(spark, statement)


def publish_profit_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    edition: int | None = None,
) -> DataFrame:
    """Publish tables and reports to ``target`` and return yearly row counts and profit.

    Rerunning on unchanged data only completes unfinished writes; changed data is republished.
    ``edition`` optionally sets the version number and cannot be reused for different data.
    """
    source = (
        fingerprint(*SourceCatalog(spark, data_dir).sales()) if target else data_dir
    )
    target = target or new_folder_path(spark, "published")
    publish.publish(enriched_orders(spark, data_dir), target, source, edition)
    return cast_decimals_to_double(publish.reconcile_published_totals(spark, target))


def _build_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    store_aggregate: bool = False,
    counted: bool = False
) -> DataFrame:
    """Register the stages and reports, and return ``profit_aggregate`` with its exact totals."""
    enriched = job.build_enriched(
        register_source_tables(SourceCatalog(spark, data_dir))
    )
    return job.build_aggregate(spark, enriched, store=store_aggregate, counted=counted)
