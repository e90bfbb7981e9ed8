"""Write the enriched orders, the aggregate and the reports to durable storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.plans.reports import REPORTS, profit_report, table_name
from tillbook.plans.stages import aggregate_profit, with_year
from tillbook.session import run_concurrently
from tillbook.storage.table import Table


def publish(
    enriched_orders: DataFrame, folder: str, source: str, edition: int | None = None
) -> None:
    """Write six tables under ``folder``, building downstream tables from the stored upstream ones.

    The enriched orders and the aggregate are partitioned by year. Each table is committed with
    ``edition`` as its batch id, so retrying an interrupted run skips the completed tables.
    ``source`` identifies the input, for example by ``fingerprint``. If ``edition`` is omitted, the
    latest edition is resumed when its source matches; otherwise a new one is started. An explicit
    edition, such as the date ``20250331``, must be new or be the latest one with the same source.
    """
    spark = enriched_orders.sparkSession
    orders_table = Table(spark, f"{folder}/enriched_orders", partition_by="Year")
    resumable_edition = (
        orders_table.properties["edition"]
        if orders_table.properties.get("source") == source
        else None
    )
    if edition is None:
        edition = (
            orders_table.next_batch if resumable_edition is None else resumable_edition
        )
    elif orders_table.has_batch(edition) and edition != resumable_edition:
        raise ValueError(
            f"edition {edition} has been published from other data, or superseded"
        )
    orders_by_year = with_year(enriched_orders).hint("rebalance", "Year")
    orders_table.replace(
        orders_by_year, batch=edition, properties={"edition": edition, "source": source}
    )
    aggregate_table = Table(spark, f"{folder}/profit_aggregate", partition_by="Year")
    aggregate_table.replace(
        aggregate_profit(orders_table.read()).drop("Lines"), batch=edition
    )
    totals = aggregate_table.read()

    def write_report(report: str) -> None:
        table = Table(spark, f"{folder}/{table_name(report)}")
        table.replace(profit_report(totals, report), batch=edition)

    run_concurrently(spark, write_report, REPORTS)


def reconcile_published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly row counts and profit for the published orders and aggregate tables.

    Evaluating the result fails if the two tables' profit totals differ for any year.
    """
    lines = Table(spark, f"{folder}/enriched_orders").read()
    aggregate = Table(spark, f"{folder}/profit_aggregate").read()
    combined = lines.select("Year", "Profit", F.lit(True).alias("IsLine")).unionByName(
        aggregate.select("Year", "TotalProfit", F.lit(False).alias("IsLine")),
        allowMissingColumns=True,
    )
    yearly_totals = combined.groupBy("Year").agg(
        F.count_if("IsLine").alias("EnrichedRows"),
        F.count_if(~F.col("IsLine")).alias("AggregateRows"),
        total("Profit").alias("Profit"),
        F.sum("TotalProfit").alias("AggregateProfit"),
    )
    profit_assertion = F.assert_true(
        F.col("Profit").eqNullSafe(F.col("AggregateProfit")),
        F.format_string(
            "the published tables disagree on the profit of year %s", "Year"
        ),
    )
    return yearly_totals.where(profit_assertion.isNull()).drop("AggregateProfit")
