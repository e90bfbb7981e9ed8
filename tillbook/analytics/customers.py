"""Profit by customer: concentration, trends and cohorts.

Lines are aggregated to one row per customer and day or month before window functions run, so window
partition size is bounded by the date range, regardless of how many lines a customer has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null, safe_divide, sum_columns, total
from tillbook.operators.joins import join_lookups
from tillbook.operators.ordering import with_running_sums
from tillbook.storage.workspace import materialize


def filter_attributable_lines(lines_df: DataFrame) -> DataFrame:
    """Keep lines with a non-null customer ID and order date."""
    return lines_df.where(F.isnotnull("CustomerID") & F.isnotnull("OrderDate"))


def compute_pareto_curve(enriched_df: DataFrame) -> DataFrame:
    """Rank customers by descending profit, with cumulative profit and cumulative share.

    Tied customers form one step of the curve and share its rank and cumulative totals.
    """
    profit = zero_if_null(total("Profit", times="Copies")).alias("Profit")
    profits_df = materialize(
        enriched_df.groupBy("CustomerID").agg(profit), "customer-profits"
    )
    steps_df = profits_df.groupBy("Profit").agg(
        F.count("*").alias("Tied"), F.sum("Profit").alias("Sum")
    )
    curve_df = with_running_sums(steps_df, [F.desc("Profit")], "Tied", "Sum").select(
        "Profit",
        (F.col("TiedSoFar") - F.col("Tied") + 1).alias("ProfitRank"),
        F.col("SumSoFar").alias("CumulativeProfit"),
        safe_divide(F.col("SumSoFar"), F.col("SumInAll")).alias("CumulativeShare"),
    )
    return join_lookups(profits_df, {"Profit": curve_df}).select(
        "CustomerID", *curve_df.columns
    )


def compute_trailing_profit(lines_df: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute daily, trailing ``window_days`` and year-to-date profit per customer and order date."""
    daily_df = (
        filter_attributable_lines(lines_df)
        .groupBy("CustomerID", "OrderDate")
        .agg(zero_if_null(total("Profit")).alias("DayProfit"))
        .withColumn("Day", F.unix_date("OrderDate"))
    )
    customer_window = Window.partitionBy("CustomerID").orderBy("Day")
    ytd_window = Window.partitionBy("CustomerID", F.year("OrderDate")).orderBy("Day")
    return daily_df.withColumns(
        {
            "TrailingProfit": F.sum("DayProfit").over(
                customer_window.rangeBetween(1 - window_days, 0)
            ),
            "YearToDateProfit": F.sum("DayProfit").over(ytd_window),
            "DaysSincePrevious": F.col("Day") - F.lag("Day").over(customer_window),
        }
    ).drop("Day")


def compute_cohort_metrics(lines_df: DataFrame) -> DataFrame:
    """Compute customer count, retention and profit by first-order month and months elapsed."""
    monthly_df = (
        filter_attributable_lines(lines_df)
        .groupBy("CustomerID", F.trunc("OrderDate", "month").alias("Month"))
        .agg(total("Profit").alias("Profit"))
        .withColumn(
            "CohortMonth", F.min("Month").over(Window.partitionBy("CustomerID"))
        )
    )
    months_since = F.timestamp_diff(
        "MONTH",
        F.col("CohortMonth").cast("timestamp_ntz"),
        F.col("Month").cast("timestamp_ntz"),
    )
    cohorts_df = monthly_df.groupBy(
        "CohortMonth", months_since.cast("int").alias("MonthsSince")
    ).agg(F.count("*").alias("Customers"), *sum_columns("Profit"))
    # Every customer in a cohort orders in its first month, so the maximum is the cohort size.
    cohort_size = F.max("Customers").over(Window.partitionBy("CohortMonth"))
    retention = safe_divide(F.col("Customers"), cohort_size).alias("Retention")
    return cohorts_df.select(
        "CohortMonth", "MonthsSince", "Customers", retention, "Profit"
    )
