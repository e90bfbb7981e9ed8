"""Aggregate enriched order lines without expanding the full join fan-out.

An id with a million order lines and a thousand customer rows produces a billion enriched lines.
To avoid this, each dimension is reduced to its distinct rows with counts, and each order line is
weighted by the count of the row it matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import line_totals
from tillbook.operators.joins import join_many_to_many
from tillbook.plans.stages import AGGREGATE_KEYS, with_order_year, with_year
from tillbook.session import fits_broadcast
from tillbook.storage.workspace import materialize


def enrich_with_multiplicity(
    lines: DataFrame, customers: DataFrame, products: DataFrame, *attribute_cols: str
) -> DataFrame:
    """Enrich order lines with only the given customer and product ``attribute_cols``.

    Matches with identical attributes collapse into one row per order line, with their multiplicity
    in ``Copies``.
    """
    dimensions = {
        "CustomerID": _count_dimension_variants(customers, "Customer", *attribute_cols),
        "ProductID": _count_dimension_variants(products, "Product", *attribute_cols),
    }
    # Join the narrower dimension first: the second join shuffles its columns with every line.
    join_order = sorted(dimensions, key=lambda key: len(dimensions[key].columns))
    enriched = join_many_to_many(
        with_order_year(lines), {key: dimensions[key] for key in join_order}
    )
    return enriched.withColumn("Copies", F.col("CustomerRows") * F.col("ProductRows"))


def account_totals(
    lines: DataFrame, customers: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    """Return enriched ``Lines`` and ``Profit`` totals by customer id, name and ``group_cols``.

    ``group_cols`` may be order line or product columns. Lines are aggregated before the join to
    customer names, and skewed ids with many totals or names are spread across that join's tasks.
    """
    totals = (
        join_many_to_many(
            lines,
            {"ProductID": _count_dimension_variants(products, "Product", *group_cols)},
        )
        .groupBy("CustomerID", *group_cols)
        .agg(*line_totals(times="ProductRows"))
    )
    customer_names = _count_dimension_variants(customers, "Customer", "CustomerName")
    if not fits_broadcast(customer_names):
        # The join samples the totals, so materialize them to avoid aggregating twice.
        totals = materialize(totals, "account-totals")
    joined = join_many_to_many(totals, {"CustomerID": customer_names})
    weighted_totals = {
        name: F.col(name) * F.col("CustomerRows") for name in ("Lines", "Profit")
    }
    return joined.withColumns(weighted_totals).drop("CustomerRows")


def aggregate_lines(
    lines: DataFrame, customers: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute the same totals as ``aggregate_profit``, additionally grouped by ``group_cols``."""
    keys = "Year", "Category", "SubCategory", *group_cols
    return (
        account_totals(with_year(lines), customers, products, *keys)
        .groupBy(*AGGREGATE_KEYS, *group_cols)
        .agg(F.sum("Profit").alias("TotalProfit"), F.sum("Lines").alias("Lines"))
    )


def _count_dimension_variants(
    dimension: DataFrame, entity: str, *attribute_cols: str
) -> DataFrame:
    """Count rows as ``<entity>Rows``, grouped by id and any ``attribute_cols`` in the dimension."""
    columns = [name for name in attribute_cols if name in dimension.columns]
    return dimension.groupBy(f"{entity}ID", *columns).agg(
        F.count("*").alias(f"{entity}Rows")
    )
