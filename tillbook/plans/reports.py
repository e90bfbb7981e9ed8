"""The four profit reports, all derived from the profit aggregate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY, cast_decimals_to_double

# Grouping columns for each report.
REPORTS = {
    "year": ("Year",),
    "year_category": ("Year", "Category"),
    "customer": ("CustomerName",),
    "customer_year": ("CustomerName", "Year"),
}
_REPORT_COLUMNS = ("Year", "Category", "CustomerName")

PREVIEW_ROWS = 20


def table_name(report: str) -> str:
    """Return the report's table name, as used in checks, row counts and storage."""
    return f"profit_by_{report}"


def build_report_sql(report: str) -> str:
    """Build a report's SQL query over the ``profit_aggregate`` view, using exact decimal sums."""
    keys = ", ".join(REPORTS[report])
    return f"""
        SELECT {keys}, CAST(sum(CAST(TotalProfit AS {MONEY})) AS DOUBLE) AS Profit
        FROM profit_aggregate
        GROUP BY {keys}
        ORDER BY Profit DESC
    """


def report_totals(aggregate: DataFrame, report: str) -> DataFrame:
    """Return a report's grouping columns and exact ``Profit`` totals, unsorted."""
    return aggregate.groupBy(*REPORTS[report]).agg(_sum_profit())


def profit_report(aggregate: DataFrame, report: str) -> DataFrame:
    """Build one of ``REPORTS`` in its output format, sorted by descending profit."""
    return sort_by_profit_desc(report_totals(aggregate, report))


def sort_by_profit_desc(totals: DataFrame) -> DataFrame:
    """Cast decimals to double and sort by descending profit, nulls last."""
    return cast_decimals_to_double(totals).orderBy(F.desc("Profit"))


def build_combined_reports(aggregate: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute all reports in one pass over the aggregate, labeled by ``Report`` and unsorted.

    Grouping columns that a report does not use are null. ``Profit`` is exact. Only the two
    finer-grained reports are shuffled from the aggregate. 'year' and 'customer' are rolled up from
    them, so ``agg_exprs`` must be additive (sums or counts).
    """
    grouping_sets = [REPORTS["year_category"], REPORTS["customer_year"]]
    detail_df = aggregate.groupingSets(grouping_sets, *_REPORT_COLUMNS).agg(
        _sum_profit(), *agg_exprs, (F.grouping("CustomerName") == 0).alias("ByCustomer")
    )
    measure_cols = detail_df.columns[len(_REPORT_COLUMNS) : -1]
    by_customer = F.col("ByCustomer")
    rollup_window = Window.partitionBy(
        "CustomerName", by_customer, "TotalYear"
    ).orderBy("Year", "Category")
    unbounded_window = rollup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rollup_df = detail_df.withColumn(
        "TotalYear", F.when(~by_customer, F.col("Year"))
    ).withColumns(
        {"IsFirst": F.row_number().over(rollup_window) == 1}
        | {f"Total{name}": F.sum(name).over(unbounded_window) for name in measure_cols}
    )
    # Emit every detail row, plus a rollup row from the first row of each window partition.
    detail_report = F.when(by_customer, "customer_year").otherwise("year_category")
    rollup_report = F.when(
        F.col("IsFirst"), F.when(by_customer, "customer").otherwise("year")
    )
    stacked = F.stack(
        F.lit(2),
        *(detail_report, "Year", "Category", "CustomerName", *measure_cols),
        *(rollup_report, "TotalYear", F.lit(None), "CustomerName"),
        *(f"Total{name}" for name in measure_cols),
    )
    return rollup_df.select(
        stacked.alias("Report", *_REPORT_COLUMNS, *measure_cols)
    ).dropna(subset="Report")


def top_rows_per_report(aggregate: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return each report's top rows by profit, ranked in ``Place``; grouping keys break ties.

    Spark applies the limit in each task before the shuffle, avoiding a full sort of any report.
    """
    tiebreakers = map(F.asc_nulls_last, ("CustomerName", "Year", "Category"))
    rank_window = Window.partitionBy("Report").orderBy(F.desc("Profit"), *tiebreakers)
    return (
        build_combined_reports(aggregate)
        .select(
            "Report",
            F.row_number().over(rank_window).alias("Place"),
            *_REPORT_COLUMNS,
            "Profit",
        )
        .where(F.col("Place") <= limit)
    )


def _sum_profit() -> Column:
    # The cast is a no-op for decimal totals, and also supports the view, which exposes doubles.
    return F.sum(F.col("TotalProfit").cast(MONEY)).alias("Profit")
