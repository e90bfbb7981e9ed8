"""Product profitability rankings and dormant product detection."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.plans.stages import with_year


def rank_top_and_bottom_products(enriched_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most and least profitable products per year and category, breaking ties by ID.

    Spark applies the ``top_n`` limit to each group within every task, before the shuffle.
    """
    profit = F.col("Profit")
    candidates_df = (
        with_year(enriched_df)
        .groupBy("Year", "Category", "ProductID")
        .agg(total("Profit", times="Copies").alias("Profit"))
        .where(profit.isNotNull())
        .withColumn("Side", F.explode(F.lit(["best", "worst"])))
    )
    rank_window = Window.partitionBy("Year", "Category", "Side").orderBy(
        F.when(F.col("Side") == "best", -profit).otherwise(profit), "ProductID"
    )
    rank = F.row_number().over(rank_window).alias("Place")
    return candidates_df.select(
        "Year", "Category", "Side", rank, "ProductID", "Profit"
    ).where(F.col("Place") <= top_n)


def dormant(lines_df: DataFrame, products_df: DataFrame, since: date) -> DataFrame:
    """Return catalogue products with no orders on or after ``since``, with their lifetime totals."""
    sales_df = lines_df.groupBy("ProductID").agg(
        F.count("*").alias("Lines"),
        F.max("OrderDate").alias("LastOrderDate"),
        total("Profit").alias("Profit"),
    )
    catalogue_df = products_df.select("ProductID").dropna().distinct()
    return (
        catalogue_df.join(sales_df, "ProductID", "left")
        .where(F.isnull("LastOrderDate") | (F.col("LastOrderDate") < since))
        .fillna({"Lines": 0})
    )
