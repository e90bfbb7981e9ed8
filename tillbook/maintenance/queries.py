"""Maintenance jobs over a directory of source tables.

Jobs that write output take a ``target`` directory, which defaults to a new shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.maintenance import aggregate, customers, orders
from tillbook.sources.delivered import SourceCatalog
from tillbook.storage.table import Table
from tillbook.storage.workspace import new_folder_path


def latest_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate order lines that the source has delivered more than once.

    The latest record per row id is kept unchanged, with a count of its ``deliveries``. Lines with
    a null row id cannot be deduplicated and are written to a separate table.
    """
    latest, _ = orders.deduplicate_order_lines(
        SourceCatalog(spark, data_dir).read("order_lines"),
        target or new_folder_path(spark, "latest-lines"),
    )
    return latest


def merge_order_corrections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change log of updates, inserts and deletes, and return the stored order table.

    Only the latest correction per row id applies, ordered by time and then by change id. It
    replaces all lines with that id and is flagged ``corrected``. The merge is idempotent.
    """
    catalog = SourceCatalog(spark, data_dir)
    target = target or new_folder_path(spark, "orders")
    table = orders.OrderTable.create(catalog.read("order_lines"), target)
    table.merge(catalog.read("order_corrections"))
    return table.read()


def incremental_profit_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh and return the stored profit aggregate, applying one batch per arrival year.

    Late-arriving lines are added to their order year, so the result equals a full rebuild.
    ``LastBatch`` is the latest arrival year in a group. Subsequent runs add only new lines.
    """
    profit_aggregate = aggregate.IncrementalAggregate(
        spark, target or new_folder_path(spark, "profit-aggregate")
    )
    profit_aggregate.catch_up(*SourceCatalog(spark, data_dir).sales())
    return cast_decimals_to_double(profit_aggregate.read())


def backfill_profit_year(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = 2023
) -> DataFrame:
    """Rebuild one year from the corrected lines and return the stored profit aggregate.

    A new ``target`` is first seeded with the aggregate of the uncorrected lines. Only the ``year``
    partition is then overwritten, so that closed years stay as they were reported.
    """
    catalog = SourceCatalog(spark, data_dir)
    sales = catalog.sales()
    table = aggregate.open_yearly_aggregate(
        sales, target or new_folder_path(spark, "profit-aggregate")
    )
    corrected = orders.apply_corrections(
        catalog.read("order_lines"), catalog.read("order_corrections")
    )
    aggregate.rebuild_year(table, year, corrected, sales.customers, sales.products)
    return cast_decimals_to_double(table.read())


def profit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how order corrections change previously reported profit per year and category.

    Returns ``ProfitBefore``, ``ProfitAfter`` and their ``Difference`` for every group, including
    unchanged ones, to help decide which years need a backfill.
    """
    catalog = SourceCatalog(spark, data_dir)
    restated = aggregate.restate_profit(
        catalog.read("order_lines"),
        catalog.read("order_corrections"),
        catalog.customers(),
        catalog.products(),
    )
    return cast_decimals_to_double(restated)


def merge_customer_updates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the change log into the stored customer table and return one current row per id.

    A customer's latest update overwrites name, country and segment, even with nulls. ``Outcome``
    is 'kept', 'updated' or 'inserted'. The upsert is idempotent.
    """
    catalog = SourceCatalog(spark, data_dir)
    target = target or new_folder_path(spark, "customers")
    table = customers.open_customer_table(catalog.customers(), target)
    customers.upsert_customers(table, catalog.customer_updates())
    return table.read().drop("UpdateID")


def customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer history, with one row per version.

    A version is valid from ``ValidFrom`` (inclusive) to ``ValidTo`` (exclusive); a null bound is
    open-ended. No-op updates create no version.
    """
    catalog = SourceCatalog(spark, data_dir)
    table = Table(spark, target or new_folder_path(spark, "customer-history"))
    table.replace(
        customers.build_customer_history(
            catalog.customers(), catalog.customer_updates()
        )
    )
    return table.read()


def profit_by_segment_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly profit by customer segment as of the order date.

    Uses the segment in effect at 00:00 on the order date, so that later changes do not reattribute
    historical profit. Every order line is counted once.
    """
    catalog = SourceCatalog(spark, data_dir)
    return cast_decimals_to_double(
        customers.profit_by_segment_as_of(
            catalog.lines(), catalog.customers(), catalog.customer_updates()
        )
    )
