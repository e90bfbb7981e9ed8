"""Maintain the stored profit aggregate and report how corrections change reported profit."""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null, total
from tillbook.maintenance.orders import combine_original_and_corrected
from tillbook.plans.counted import aggregate_lines, enrich_with_multiplicity
from tillbook.plans.stages import AGGREGATE_KEYS, with_year
from tillbook.sources.delivered import SalesTables, clean_lines
from tillbook.storage.fingerprints import fingerprint
from tillbook.storage.table import Table
from tillbook.storage.totals import RunningTotals
from tillbook.storage.workspace import materialize

log = logging.getLogger(__name__)


class IncrementalAggregate:
    """The profit aggregate, updated incrementally from numbered batches of new order lines.

    Profit sums are exact, so the result equals a full rebuild whichever years a batch affects.
    ``LastBatch`` is the highest batch id that contributed to a group.
    """

    def __init__(self, spark: SparkSession, path: str):
        table = Table(spark, path, partition_by="Year")
        measures = {"TotalProfit": F.sum, "LastBatch": F.max}
        self._totals = RunningTotals(table, AGGREGATE_KEYS, measures)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._totals.table.has_batch(batch_id)

    def apply(
        self, batch_id: int, totals: DataFrame, checkpoint: dict | None = None
    ) -> None:
        """Add a batch's totals and record its id in one commit. A replayed batch is ignored.

        A batch that arrives in several parts records a ``checkpoint`` after each part instead.
        """
        totals = totals.withColumn("LastBatch", F.lit(batch_id))
        self._totals.add(totals, None if checkpoint else batch_id, checkpoint)

    def catch_up(
        self, lines: DataFrame, customers: DataFrame, products: DataFrame
    ) -> None:
        """Apply all unprocessed lines as one batch per arrival year, oldest first.

        The table stores a watermark (the last arrival time) and a line count for each year, so a
        partial year can be resumed. The table is rebuilt if the line count up to a watermark or
        the dimension tables have changed. All pending batches are aggregated in one pass, grouped
        by batch, so that a long backlog does not need one scan per batch.
        """
        table = self._totals.table
        dim_fingerprint = fingerprint(customers, products)
        watermarks = table.properties.get("years", {})
        lines = lines.withColumn("LastBatch", F.year("ReceivedAt"))
        is_new = _is_after_watermark(watermarks)
        arrivals = _summarize_arrivals(lines, is_new)
        new_watermarks = {
            str(row.LastBatch): {"until": row.Until, "lines": row.Lines}
            for row in arrivals
        }
        processed_counts = {
            str(row.LastBatch): row.Lines - row.New
            for row in arrivals
            if row.Lines > row.New
        }
        counts_match = processed_counts == {
            year: entry["lines"] for year, entry in watermarks.items()
        }
        if table.exists and not (
            counts_match and table.properties.get("lists") == dim_fingerprint
        ):
            log.warning(
                "the input of batches in %s has changed; rebuilding it", table.path
            )
            rebuilt = aggregate_lines(lines, customers, products, "LastBatch")
            self._totals.restart(
                rebuilt, {"years": new_watermarks, "lists": dim_fingerprint}
            )
            return

        batches = aggregate_lines(lines.where(is_new), customers, products, "LastBatch")
        batches = materialize(batches, "batches", partition_by="LastBatch")
        for year in (row.LastBatch for row in arrivals if row.New):
            watermarks = watermarks | {str(year): new_watermarks[str(year)]}
            totals = batches.where(F.col("LastBatch") == year)
            self.apply(year, totals, {"years": watermarks, "lists": dim_fingerprint})
        if not table.exists:
            # No data has arrived yet, so create an empty table for readers to query.
            self._totals.add(batches, None, {"lists": dim_fingerprint})
        self._totals.fold()

    def read(self) -> DataFrame:
        """Return the aggregate over all applied batches."""
        return self._totals.read()


def _is_after_watermark(watermarks: dict) -> Column:
    """Return whether a line is newer than its arrival year's watermark (true if there is none)."""
    cutoffs = (
        F.when(
            F.col("LastBatch") == int(year), F.lit(entry["until"]).cast("timestamp_ntz")
        )
        for year, entry in watermarks.items()
    )
    return F.coalesce(
        *(F.col("ReceivedAt") > cutoff for cutoff in cutoffs), F.lit(True)
    )


def _summarize_arrivals(lines: DataFrame, is_new: Column) -> list[Row]:
    """Collect total and new line counts and the last arrival time per year, oldest first."""
    yearly_stats = lines.groupBy("LastBatch").agg(
        F.count("*").alias("Lines"),
        F.count_if(is_new).alias("New"),
        F.max("ReceivedAt").cast("string").alias("Until"),
    )
    return sorted(yearly_stats.collect())


def open_yearly_aggregate(sales: SalesTables, path: str) -> Table:
    """Open the year-partitioned aggregate at ``path``, building it from ``sales`` if missing."""
    table = Table(sales.lines.sparkSession, path, partition_by="Year")
    if not table.exists:
        table.replace(aggregate_lines(*sales).drop("Lines"))
    return table


def rebuild_year(
    table: Table,
    year: int,
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> None:
    """Overwrite one year's partition of a stored aggregate, leaving other partitions untouched."""
    # Prefilter on the raw string, which is cheap, to avoid parsing dates from other years.
    lines = clean_lines(order_lines.where(F.col("order_date").endswith(f"/{year:04d}")))
    year_lines = lines.where(F.year("OrderDate") == year)
    table.replace(
        aggregate_lines(year_lines, customers, products).drop("Lines"), [year]
    )


def restate_profit(
    order_lines: DataFrame,
    corrections: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return profit before and after corrections, and the difference, per year and category."""
    lines = with_year(
        clean_lines(combine_original_and_corrected(order_lines, corrections))
    )
    return (
        enrich_with_multiplicity(lines, customers, products, "Category")
        .groupBy("Year", "Category")
        .agg(
            zero_if_null(total("Profit", where="given", times="Copies")).alias(
                "ProfitBefore"
            ),
            zero_if_null(total("Profit", where="standing", times="Copies")).alias(
                "ProfitAfter"
            ),
        )
        .withColumn("Difference", F.col("ProfitAfter") - F.col("ProfitBefore"))
    )
