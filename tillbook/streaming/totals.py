"""Streaming jobs that maintain running profit totals.

Late data can change any total, so none is ever final. To avoid keeping the totals in both Spark's
state store and a table, each micro-batch is aggregated on its own and added to the stored totals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.catalog import register_view
from tillbook.functions.money import line_totals, sum_columns, total
from tillbook.functions.parsing import day_first_date
from tillbook.maintenance.aggregate import IncrementalAggregate
from tillbook.plans.counted import aggregate_lines, enrich_with_multiplicity
from tillbook.sources.delivered import clean_lines
from tillbook.storage.table import Table
from tillbook.storage.totals import RunningTotals
from tillbook.streaming.job import StreamJob


class LiveProfitAggregate(StreamJob):
    """The profit aggregate of all lines so far, also queryable as ``live_profit_aggregate``."""

    def __init__(self, customers: DataFrame, products: DataFrame, output_dir: str):
        super().__init__(customers.sparkSession, output_dir)
        self._details = customers, products
        self._aggregate = IncrementalAggregate(
            self.spark, f"{output_dir}/profit_aggregate"
        )
        if self._aggregate.has_batch(0):
            self._register()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_lines(stream_df).select(
            "OrderDate", "CustomerID", "ProductID", "Profit"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._aggregate.apply(batch_id, aggregate_lines(batch_df, *self._details))
        self._register()

    def read(self) -> DataFrame:
        return self._aggregate.read().drop("LastBatch")

    def _register(self) -> None:
        register_view(self.read(), "live_profit_aggregate")


class DailyProfit(StreamJob):
    """Maintain line counts and profit per order date, split into on-time and late lines.

    Late lines, which arrive after the grace period, are also stored in full in ``late_lines``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, grace_period_days: int = 7
    ):
        super().__init__(spark, output_dir)
        self._days_open = grace_period_days
        self.late_lines = Table(spark, f"{output_dir}/late_lines")
        self._totals = RunningTotals(
            Table(spark, f"{output_dir}/daily_profit"),
            ["OrderDate"],
            dict.fromkeys(
                ["OnTimeLines", "OnTimeProfit", "LateLines", "LateProfit"], F.sum
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_days = F.date_diff(F.col("received_at").cast("date"), "OrderDate")
        dated_df = stream_df.withColumn("OrderDate", day_first_date("order_date"))
        return dated_df.withColumn(
            "Late", F.coalesce(delay_days > self._days_open, F.lit(False))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("Late")
        self.late_lines.append(
            batch_df.where(is_late).drop("OrderDate", "Late"), batch_id
        )
        self.late_lines.compact()
        daily_df = batch_df.groupBy("OrderDate").agg(
            F.count_if(~is_late).alias("OnTimeLines"),
            total("profit", where="NOT Late").alias("OnTimeProfit"),
            F.count_if(is_late).alias("LateLines"),
            total("profit", where="Late").alias("LateProfit"),
        )
        self._totals.add(daily_df, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()


class SlidingWindowProfit(StreamJob):
    """Maintain line counts and profit per category in arrival-time windows that slide daily."""

    def __init__(
        self,
        customers: DataFrame,
        products: DataFrame,
        output_dir: str,
        window_days: int = 7,
    ):
        super().__init__(customers.sparkSession, output_dir)
        self._details = customers, products
        self._days = window_days
        self._totals = RunningTotals(
            Table(self.spark, f"{output_dir}/sliding_profit"),
            ["WindowStart", "Category"],
            {"Lines": F.sum, "Profit": F.sum},
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_lines(stream_df).select(
            "ReceivedAt", "CustomerID", "ProductID", "Profit"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day so that daily totals, not individual lines, are copied per window.
        day = F.col("ReceivedAt").cast("date").cast("timestamp_ntz").alias("Day")
        windowed_df = (
            enrich_with_multiplicity(batch_df, *self._details, "Category")
            .groupBy(day, "Category")
            .agg(*line_totals(times="Copies"))
            .groupBy(F.window("Day", f"{self._days} days", "1 day"), "Category")
            .agg(*sum_columns("Lines", "Profit"))
        )
        self._totals.add(
            windowed_df.withColumn("WindowStart", F.to_date("window.start")), batch_id
        )

    def read(self) -> DataFrame:
        return self._totals.read()


class CustomerSessions(StreamJob):
    """Group each customer's order lines into sessions, split at gaps longer than ``gap_minutes``.

    Lines are bucketed into tumbling windows (slots) as long as the gap. A customer's lines in one
    slot always belong to the same session, so only each slot's time range and totals are stored,
    and a late line just updates its slot. Consecutive slots are merged into sessions on read. Slots
    per customer are bounded by elapsed time, even for a guest account whose session never ends.
    """

    def __init__(self, spark: SparkSession, output_dir: str, gap_minutes: int = 30):
        super().__init__(spark, output_dir)
        self._gap_minutes = gap_minutes
        self._slots = RunningTotals(
            Table(spark, f"{output_dir}/slots", partition_by="Year"),
            ["Year", "CustomerID", "Slot"],
            {"First": F.min, "Last": F.max, "Lines": F.sum, "Profit": F.sum},
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines_df = clean_lines(stream_df).select("CustomerID", "ReceivedAt", "Profit")
        return lines_df.where(F.isnotnull("CustomerID"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        slot_start = F.window("ReceivedAt", f"{self._gap_minutes} minutes")[
            "start"
        ].alias("Slot")
        slots_df = batch_df.groupBy("CustomerID", slot_start).agg(
            F.min("ReceivedAt").alias("First"),
            F.max("ReceivedAt").alias("Last"),
            *line_totals(),
        )
        self._slots.add(slots_df.withColumn("Year", F.year("Slot")), batch_id)

    def read(self) -> DataFrame:
        customer_window = Window.partitionBy("CustomerID").orderBy("First")
        gap = F.col("First") - F.lag("Last").over(customer_window)
        max_gap = F.make_dt_interval(mins=F.lit(self._gap_minutes))
        return (
            self._slots.read()
            .withColumn("Resumes", gap > max_gap)
            .withColumn("Session", F.count_if("Resumes").over(customer_window))
            .groupBy("CustomerID", "Session")
            .agg(
                F.min("First").alias("SessionStart"),
                F.max("Last").alias("SessionEnd"),
                *sum_columns("Lines", "Profit"),
            )
            .drop("Session")
        )
