"""Entry points that run each streaming job over the data available in a source directory.

When rerun with the same ``target``, a job processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import cast_decimals_to_double, total
from tillbook.plans.stages import with_year
from tillbook.schemas import with_reporting_names
from tillbook.sources.delivered import SourceCatalog, clean_lines
from tillbook.storage.workspace import new_folder_path
from tillbook.streaming import tables, totals
from tillbook.streaming.job import read_table_stream


def stream_order_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest order files and return the record count, price total and profit per file and year.

    Each valid file is appended to the raw order table exactly once. Invalid files are recorded in
    a quarantine table and do not stop the stream.
    """
    location = SourceCatalog(spark, data_dir).archives().orders
    job = tables.OrderFileIngest(
        spark, target or new_folder_path(spark, "order-ingest")
    )
    orders_df = job.take_in(location)
    by_file_and_year = with_year(with_reporting_names(orders_df)).groupBy(
        "FileName", "Year"
    )
    return cast_decimals_to_double(
        by_file_and_year.agg(
            F.count("*").alias("Records"),
            F.sum("Price").alias("PriceTotal"),
            total("Profit").alias("Profit"),
        )
    )


def stream_enriched_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich order lines as they arrive and return the enriched order table.

    The result has the same rows as ``enriched_orders``, each with its arrival timestamp.
    """
    catalog = SourceCatalog(spark, data_dir)
    target = target or new_folder_path(spark, "enriched-feed")
    job = tables.EnrichedOrderFeed(catalog.customers(), catalog.products(), target)
    return job.catch_up(read_table_stream(catalog, "order_lines"))


def stream_dedup_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the order line stream and return the distinct lines.

    Lines are duplicates if all eleven source columns match, regardless of arrival time. This
    prevents a redelivered line's profit from being double-counted.
    """
    job = tables.DeduplicatedOrderFeed(
        spark, target or new_folder_path(spark, "first-deliveries")
    )
    return job.catch_up(
        read_table_stream(SourceCatalog(spark, data_dir), "order_lines")
    )


def stream_corrections_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert incoming corrections into the order table and return line counts and profit per year.

    The table is initialized from the order lines. A correction that arrives after a newer one
    neither overwrites it nor restores a deleted line.
    """
    catalog = SourceCatalog(spark, data_dir)
    target = target or new_folder_path(spark, "correction-feed")
    job = tables.CorrectionFeed(catalog.read("order_lines"), target)
    orders_df = job.catch_up(read_table_stream(catalog, "order_corrections"))
    by_year = with_year(clean_lines(orders_df)).groupBy("Year")
    return cast_decimals_to_double(
        by_year.agg(
            F.count("*").alias("Lines"),
            F.count_if("corrected").alias("CorrectedLines"),
            total("Profit").alias("Profit"),
        )
    )


def stream_profit_aggregate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the profit aggregate from a stream of order lines.

    The result equals ``profit_aggregate`` over the lines processed so far, and is registered as
    the ``live_profit_aggregate`` view after every micro-batch.
    """
    catalog = SourceCatalog(spark, data_dir)
    target = target or new_folder_path(spark, "live-aggregate")
    job = totals.LiveProfitAggregate(catalog.customers(), catalog.products(), target)
    return cast_decimals_to_double(
        job.catch_up(read_table_stream(catalog, "order_lines"))
    )


def stream_daily_profit_late_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return running daily profit, with on-time and late order lines in separate columns.

    A line is late if it arrives more than a week after its order date, when that day is closed for
    accounting. Late lines are also stored in full so they can be posted later.
    """
    job = totals.DailyProfit(spark, target or new_folder_path(spark, "daily-profit"))
    return cast_decimals_to_double(
        job.catch_up(read_table_stream(SourceCatalog(spark, data_dir), "order_lines"))
    )


def stream_sliding_profit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return profit per category over seven-day windows that slide by one day.

    Each line counts toward the seven windows that contain its arrival time, which smooths out
    weekly seasonality. Windows that are still open are included.
    """
    catalog = SourceCatalog(spark, data_dir)
    target = target or new_folder_path(spark, "sliding-profit")
    job = totals.SlidingWindowProfit(catalog.customers(), catalog.products(), target)
    return cast_decimals_to_double(
        job.catch_up(read_table_stream(catalog, "order_lines"))
    )


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each customer's incoming order lines and return the profit per session.

    A gap of more than thirty minutes starts a new session. An out-of-order line is still counted,
    and may merge two sessions into one.
    """
    job = totals.CustomerSessions(spark, target or new_folder_path(spark, "sessions"))
    return cast_decimals_to_double(
        job.catch_up(read_table_stream(SourceCatalog(spark, data_dir), "order_lines"))
    )
