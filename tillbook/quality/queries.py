"""Data quality reports over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import register_view
from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators.sampling import stratified_sample
from tillbook.plans.queries import profit_by_year
from tillbook.plans.stages import with_year
from tillbook.quality import deliveries, identity, keys, names, profile, quarantine
from tillbook.sources.delivered import SourceCatalog
from tillbook.storage.workspace import new_folder_path

AUDIT_SAMPLE_ONE_IN = 100

# Label columns that the reports group by, keyed by source table.
LABEL_COLUMNS = {
    "order_lines": ["ship_mode"],
    "customer_rows": ["country", "segment"],
    "product_rows": ["category", "sub_category"],
}


def order_line_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write accepted and quarantined order lines to ``target``; return the latter with reasons.

    A line is quarantined for a missing ID or profit, an invalid date, a ship date before the order
    date, or an unparseable price. The outputs are registered as the ``accepted_order_lines`` and
    ``quarantined_order_lines`` views, which together contain exactly the input rows.
    """
    accepted, quarantined = quarantine.quarantine_invalid_lines(
        SourceCatalog(spark, data_dir).read("order_lines"),
        target or new_folder_path(spark, "screened-lines"),
    )
    register_view(accepted, "accepted_order_lines")
    register_view(quarantined, "quarantined_order_lines")
    summary = quarantined.select("row_id", "order_id", "received_at", "reasons")
    return summary.toDF("RowID", "OrderID", "ReceivedAt", "Reasons")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, padding, cardinality and length for each raw string column.

    Review this before using a column as a key or label. All counts are exact.
    """
    catalog = SourceCatalog(spark, data_dir)
    tables = "order_lines", "customer_rows", "product_rows"
    return profile.profile_text_columns(
        {table: catalog.read(table) for table in tables}
    )


def stray_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels with inconsistent case or padding, along with their most frequent spelling.

    Reports group on exact string values, so 'home', 'Home ' and 'Home' form separate groups. Use
    this list to correct the source data.
    """
    catalog = SourceCatalog(spark, data_dir)
    labels = {
        table: catalog.read(table).select(columns)
        for table, columns in LABEL_COLUMNS.items()
    }
    return profile.find_spelling_variants(labels)


def unmatched_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product IDs dropped by enrichment, with lost profit and a suggested fix.

    There is one row per ``Side`` and ``Id``, including null IDs. ``NearMatch`` is a dimension key
    that differs only in case or padding. A line with two unmatched IDs counts on both sides.
    """
    return cast_decimals_to_double(
        keys.find_unmatched_keys(*SourceCatalog(spark, data_dir).sales())
    )


def repeated_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer and product IDs and the number of extra order rows each causes.

    ``Copies`` is an ID's row count and ``Variants`` is its distinct row count. An ID with one
    variant can be safely deduplicated; multiple variants need manual resolution.
    """
    return keys.find_duplicate_keys(*SourceCatalog(spark, data_dir).sales())


def profit_reconciliation(
    spark: SparkSession, data_dir: str, *, counted: bool = False
) -> DataFrame:
    """Reconcile source profit to reported profit per year and validate it against the report.

    For both line counts and profit, source - dropped + extra = reported. This explains why the
    reports differ from the source totals. The job fails if ``profit_by_year``, run with the same
    ``counted``, does not match.
    """
    sales = SourceCatalog(spark, data_dir).sales()
    yearly_report = profit_by_year(spark, data_dir, counted=counted)
    return cast_decimals_to_double(
        keys.validate_against_report(
            keys.build_profit_reconciliation(*sales), yearly_report
        )
    )


def profit_aggregate_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit, counting each line once even with unmatched or duplicate keys.

    Unmatched keys get null labels and duplicate keys use the lexicographically first labels, so
    ``Lines`` sums to the number of order lines.
    """
    return cast_decimals_to_double(
        keys.aggregate_profit_lossless(*SourceCatalog(spark, data_dir).sales())
    )


def shared_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names under which the reports merge multiple customers, with profit per ID.

    ``Customers`` is the number of IDs with orders under a name, and ``NameProfit`` is the total
    that the report shows for that name.
    """
    return cast_decimals_to_double(
        names.find_shared_names(*SourceCatalog(spark, data_dir).sales())
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate names that the reports would list as different customers.

    Names are compared on letters only, ignoring case and accents. The result includes every pair
    that is equal (``Distance`` 0) or differs by one insertion, deletion or substitution (1).
    """
    return names.find_similar_names(SourceCatalog(spark, data_dir).customers())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person and return it with that person's total profit.

    Accounts belong to one person if they are transitively linked by shared emails or phones.
    Placeholders such as 'none' are ignored. ``PersonID`` is the person's minimum account ID.
    """
    catalog = SourceCatalog(spark, data_dir)
    return cast_decimals_to_double(
        identity.profit_by_person(catalog.customers("Email", "Phone"), catalog.lines())
    )


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose lines have conflicting customers, order dates or ship modes.

    Each row includes the distinct count of all three fields, with null counted as a value. Such
    orders are split across multiple groups in a report.
    """
    return deliveries.find_header_conflicts(SourceCatalog(spark, data_dir).lines())


def row_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of missing source row IDs.

    Each gap lies between two received IDs and indicates a lost delivery.
    """
    return deliveries.find_missing_row_ids(SourceCatalog(spark, data_dir).lines())


def resent_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order files resent under a new name, with the double-counted profit.

    Among files with identical content, the earliest received is the original. Duplicates that add
    no records are excluded.
    """
    return cast_decimals_to_double(
        deliveries.resent_files(spark, SourceCatalog(spark, data_dir).archives().orders)
    )


def order_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic, weighted 1% sample of order lines, stratified by year and ship mode.

    Each stratum contributes 1% of its lines, rounded up. ``Weight`` is the number of lines that a
    sampled line represents. The same input and ``seed`` produce the same sample.
    """
    strata = "Year", "ShipMode"
    lines = with_year(SourceCatalog(spark, data_dir).lines())
    population = lines.select(*strata, "RowID", "OrderID", "ReceivedAt", "Profit")
    return stratified_sample(population, strata, AUDIT_SAMPLE_ONE_IN, seed)
