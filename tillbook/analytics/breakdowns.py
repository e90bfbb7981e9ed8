"""Profit breakdowns by hierarchy, market, year and discount, and lead times by ship mode."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import cents, line_totals, safe_divide, sum_columns, total
from tillbook.functions.parsing import day_first_date
from tillbook.plans.stages import with_year
from tillbook.session import estimate_num_partitions

# Inclusive upper bound of each discount band. Larger discounts are 'high'.
DISCOUNT_BANDS = {"none": 0.0, "low": 0.2, "medium": 0.4}


def compute_subtotals(enriched_df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Roll up ``Lines`` and ``Profit`` to each ``Depth`` of a hierarchy; 0 is the grand total.

    Pre-aggregates at the finest grain so the rollup expands groups rather than individual lines.
    """
    aggregated_df = enriched_df.groupBy(*levels).agg(*line_totals(times="Copies"))
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("Depth")
    return (
        aggregated_df.rollup(*levels)
        .agg(depth, *sum_columns("Lines", "Profit"))
        .select("Depth", *levels, "Lines", "Profit")
    )


def build_market_cube(enriched_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a cube of ``Profit`` and exact distinct counts of ``Orders`` and ``Customers``.

    A plain cube would shuffle each ID once per grouping set. Instead, rows are partitioned by ID
    and only an ID's first occurrence in each group is counted, which makes the counts additive.
    """
    stacked_ids = F.stack(
        F.lit(2),
        *(F.lit(True), F.col("OrderID"), F.lit(None).cast("double")),
        *(F.lit(False), F.col("CustomerID"), F.col("Profit")),
    )
    id_cells_df = (
        enriched_df.select(
            *dimensions, "Copies", stacked_ids.alias("IsOrder", "Id", "Profit")
        )
        .where(F.isnotnull("Id"))
        .groupBy(*dimensions, "IsOrder", "Id")
        .agg(total("Profit", times="Copies").alias("Profit"))
    )
    flagged_df, flag_cols = _flag_first_occurrences(
        id_cells_df, ["Id", "IsOrder"], dimensions
    )
    cells_df = flagged_df.groupBy(*dimensions, "IsOrder").agg(
        *(F.count_if(flag).alias(flag) for flag in flag_cols.values()),
        *sum_columns("Profit"),
    )

    def count_distinct_ids(condition: Column) -> Column:
        counts = (
            F.when(
                F.grouping_id() == grouping_id,
                F.sum(F.when(condition, F.col(flag)).otherwise(0)),
            )
            for grouping_id, flag in flag_cols.items()
        )
        return F.coalesce(*counts)

    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(dim) == 0, dim) for dim in dimensions)
    )
    return (
        cells_df.cube(*dimensions)
        .agg(
            F.when(grouped_by == "", "total").otherwise(grouped_by).alias("GroupedBy"),
            count_distinct_ids(F.col("IsOrder")).alias("Orders"),
            count_distinct_ids(~F.col("IsOrder")).alias("Customers"),
            *sum_columns("Profit"),
        )
        .select("GroupedBy", *dimensions, "Orders", "Customers", "Profit")
    )


def year_over_year(enriched_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's yearly ``Profit``, prior-year ``PriorProfit`` and ``Growth``."""
    profit = total("Profit", times="Copies").alias("Profit")
    yearly_df = with_year(enriched_df).groupBy("Year", *group_cols).agg(profit)
    prior_year_window = (
        Window.partitionBy(*group_cols).orderBy("Year").rangeBetween(-1, -1)
    )
    prior_profit = F.col("PriorProfit")
    return (
        yearly_df.where(F.isnotnull("Year"))
        .withColumn("PriorProfit", F.max("Profit").over(prior_year_window))
        .withColumn(
            "Growth", safe_divide(F.col("Profit") - prior_profit, F.abs(prior_profit))
        )
    )


def filter_priced_sales(lines_df: DataFrame) -> DataFrame:
    """Keep lines with a defined margin: positive quantity and non-null price, discount and profit."""
    return lines_df.where(F.col("Quantity") > 0).dropna(
        subset=["Price", "Discount", "Profit"]
    )


def margin_by_band(enriched_df: DataFrame) -> DataFrame:
    """Aggregate revenue, profit, margin and loss-making lines by category and discount band."""
    discount = F.col("Discount")
    copies = F.col("Copies")
    bands = (
        F.when(discount <= upper_bound, band)
        for band, upper_bound in DISCOUNT_BANDS.items()
    )
    return (
        filter_priced_sales(enriched_df)
        .groupBy("Category", F.coalesce(*bands, F.lit("high")).alias("Band"))
        .agg(
            F.sum(copies).alias("Lines"),
            F.sum(F.when(cents("Profit") < 0, copies).otherwise(0)).alias("LossLines"),
            F.sum(F.col("Quantity") * F.col("Price") * (1 - discount) * copies).alias(
                "Revenue"
            ),
            total("Profit", times="Copies").alias("Profit"),
        )
        .withColumn("Margin", safe_divide(F.col("Profit"), F.col("Revenue")))
    )


def compute_lead_times(raw_lines_df: DataFrame) -> DataFrame:
    """Summarize order-to-ship days by year and ship mode, with exact median and 95th percentile.

    Raw lines are pre-aggregated by their date strings to avoid parsing the dates on every line.
    Lead times are whole days, so percentiles come from a histogram without sorting the lines.
    """
    group_cols = ("Year", "ShipMode")
    days = F.col("Days")
    count = F.col("count")
    order_date = day_first_date("order_date")
    ship_date = day_first_date("ship_date")
    histogram_df = (
        raw_lines_df.groupBy(
            "order_date", "ship_date", F.col("ship_mode").alias("ShipMode")
        )
        .count()
        .withColumns(
            {"Year": F.year(order_date), "Days": F.date_diff(ship_date, order_date)}
        )
        .groupBy(*group_cols, days)
        # A plain filter would be pushed down to the scan and parse the dates on every line.
        .agg(F.sum(F.when(days >= 0, count)).alias("count"))
        .where(count.isNotNull())
    )
    window = Window.partitionBy(*group_cols)
    window_counts = {
        "UpTo": F.sum(count).over(window.orderBy(days)),
        "All": F.sum(count).over(window),
    }

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("UpTo") * 100 >= F.col("All") * percent, days))

    return (
        histogram_df.withColumns(window_counts)
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("Lines"),
            safe_divide(F.sum(days * count), F.sum(count)).alias("MeanDays"),
            percentile(50).alias("MedianDays"),
            percentile(95).alias("P95Days"),
            F.max(days).alias("MaxDays"),
        )
    )


def _flag_first_occurrences(
    df: DataFrame, id_cols: Sequence[str], dimensions: Sequence[str]
) -> tuple[DataFrame, dict[int, str]]:
    """Add a column per grouping set that flags each ID's first row within its group.

    ``df`` has one row per ID and cube cell, so even a hot key has no more rows than there are cells.
    Returns the flagged DataFrame and a mapping from ``grouping_id`` to flag column name.
    """
    flag_cols = {0: "_first_0"}
    flagged_df = df.repartition(estimate_num_partitions(df), *id_cols)
    # A sort covers every grouping set that is a prefix of its keys; rotations cover 3 dimensions.
    rotations = [
        (*dimensions[start:], *dimensions[:start]) for start in range(len(dimensions))
    ]
    for sort_cols in (*rotations, *permutations(dimensions)):
        id_window = Window.partitionBy(*id_cols).orderBy(*sort_cols)
        is_first = F.row_number().over(id_window) == 1
        new_flags = {}
        for index, dim in enumerate(sort_cols):
            grouping_id = sum(
                1 << bit
                for bit, name in enumerate(dimensions[::-1])
                if name in sort_cols[index:]
            )
            if grouping_id not in flag_cols:
                flag_cols[grouping_id] = f"_first_{grouping_id}"
                new_flags[flag_cols[grouping_id]] = is_first
            is_first |= ~F.lag(dim).over(id_window).eqNullSafe(F.col(dim))
        flagged_df = flagged_df.withColumns(new_flags)
    return flagged_df.withColumn(flag_cols[0], F.lit(True)), flag_cols
