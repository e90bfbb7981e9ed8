"""DataFrame transformations for the stages between the raw tables and the reports.

::

    raw_orders -----------------------------+
    raw_customers --> enriched_customers ---+--> enriched_orders --> profit_aggregate
    raw_products ---> enriched_products ----+
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import rounded, total
from tillbook.operators.joins import join_many_to_many
from tillbook.schemas import (
    REQUIRED_CUSTOMER_HEADERS,
    REQUIRED_PRODUCT_HEADERS,
    with_reporting_names,
)
from tillbook.session import fits_broadcast

STAGES = (
    "raw_orders",
    "raw_customers",
    "raw_products",
    "enriched_customers",
    "enriched_products",
    "enriched_orders",
    "profit_aggregate",
)

# The columns of enriched_orders, in order.
ENRICHED_COLUMNS = (
    "OrderID",
    "OrderDate",
    "CustomerID",
    "CustomerName",
    "Country",
    "ProductID",
    "Category",
    "SubCategory",
    "Profit",
)

# The grouping keys of profit_aggregate.
AGGREGATE_KEYS = ("Year", "Category", "SubCategory", "CustomerName")

# The order year, derived before the joins so that yearly totals avoid shuffling full dates.
ORDER_YEAR = "_order_year"

# Order line limits that a preview tries before falling back to the full table.
_PREVIEW_SLICES = (1024, 65_536)


def enrich_customers(raw_customers: DataFrame) -> DataFrame:
    """Select and rename the four customer reporting columns, preserving all rows and values."""
    return with_reporting_names(raw_customers.select(*REQUIRED_CUSTOMER_HEADERS))


def enrich_products(raw_products: DataFrame) -> DataFrame:
    """Select and rename the three product reporting columns, preserving all rows and values."""
    return with_reporting_names(raw_products.select(*REQUIRED_PRODUCT_HEADERS))


def join_dimensions(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join order lines to the customer and product dimensions.

    Unmatched lines are dropped and duplicate ids cause fan-out; ``tillbook.quality`` measures both.
    Prefer ``tillbook.plans.counted`` when only totals are needed.
    """
    if fits_broadcast(products):
        return join_many_to_many(
            lines, {"CustomerID": customers, "ProductID": products}
        )
    # Join customers last to co-locate each customer's lines for partial aggregation by name.
    return join_many_to_many(lines, {"ProductID": products, "CustomerID": customers})


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add customer and product attributes to typed order lines and round profit to cents.

    ``extra_columns`` lists additional order columns to keep and may include ``ORDER_YEAR``.
    """
    lines = with_reporting_names(orders).withColumn("Profit", rounded("Profit"))
    enriched = join_dimensions(with_order_year(lines), customers, products)
    return enriched.select(*ENRICHED_COLUMNS, *extra_columns)


def preview_enriched(
    orders: DataFrame, customers: DataFrame, products: DataFrame, rows: int
) -> DataFrame:
    """Return ``rows`` arbitrary enriched order lines, or all of them if there are fewer.

    Increasingly large order samples are tried first, with their ids broadcast to avoid a shuffle.
    """
    spark = orders.sparkSession
    for sample_size in _PREVIEW_SLICES:
        sample = orders.limit(sample_size).toArrow()
        lines = with_reporting_names(spark.createDataFrame(sample))
        dimensions = (
            dimension.join(F.broadcast(lines.select(key)), key, "left_semi")
            for key, dimension in {
                "CustomerID": customers,
                "ProductID": products,
            }.items()
        )
        preview = enrich_orders(lines, *dimensions).limit(rows).toArrow()
        if preview.num_rows == rows or sample.num_rows < sample_size:
            return spark.createDataFrame(preview)
    return enrich_orders(orders, customers, products).limit(rows)


def with_order_year(lines: DataFrame) -> DataFrame:
    """Add ``ORDER_YEAR`` if ``OrderDate`` is present, for ``with_year`` to use after the joins."""
    if "OrderDate" not in lines.columns:
        return lines
    return lines.withColumn(ORDER_YEAR, F.year("OrderDate"))


def with_year(lines: DataFrame) -> DataFrame:
    """Add the reporting ``Year``: the year of the order date, or null if the date is missing."""
    year = F.col(ORDER_YEAR) if ORDER_YEAR in lines.columns else F.year("OrderDate")
    return lines.withColumn("Year", year)


def aggregate_profit(enriched: DataFrame) -> DataFrame:
    """Compute the exact ``TotalProfit`` and the ``Lines`` count by ``AGGREGATE_KEYS``.

    Customers are grouped by name, so customers with the same name are reported as one.
    """
    grouped = with_year(enriched).groupBy(*AGGREGATE_KEYS)
    return grouped.agg(
        total("Profit").alias("TotalProfit"), F.count("*").alias("Lines")
    )
