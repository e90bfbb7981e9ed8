"""Approximate aggregation jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.estimates import sketches
from tillbook.plans.counted import enrich_with_multiplicity
from tillbook.quality.keys import unpivot_join_keys
from tillbook.sources.delivered import SourceCatalog
from tillbook.storage.table import Table
from tillbook.storage.workspace import new_folder_path

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Allows for sketch error: every ID on at least 0.5% of order lines is reported, none below 0.4%.
HEAVY_HITTER_MIN_SHARE = 0.0045


def approx_active_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the number of distinct customers with orders per month, per year and overall.

    Distinct counts are not additive, but the persisted monthly sketches can be merged without
    rescanning the order lines. ``Lines`` is exact; ``Customers`` is typically within 1%.
    """
    sketch_table = Table(spark, target or new_folder_path(spark, "monthly-customers"))
    sketch_table.replace(
        sketches.monthly_customers(SourceCatalog(spark, data_dir).lines())
    )
    return sketches.estimate_active_customers(sketch_table.read())


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of order line profit for each category.

    For each of ``PERCENTILES``, returns an observed profit with a rank error of at most about 0.2
    percentage points. Does not sort the order lines.
    """
    enriched_df = enrich_with_multiplicity(
        *SourceCatalog(spark, data_dir).sales(), "Category"
    )
    return sketches.estimate_profit_percentiles(enriched_df, "Category", PERCENTILES)


def approx_heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter customer and product IDs in the order lines.

    Returns every ID on at least 0.5% of order lines and none on less than 0.4%. These keys skew
    joins and averages. The error in ``Lines`` is at most 0.1% of ``TotalLines``.
    """
    return sketches.find_heavy_hitters(
        unpivot_join_keys(SourceCatalog(spark, data_dir).lines()),
        HEAVY_HITTER_MIN_SHARE,
    )


def approx_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap of each pair of sub-categories, for cross-selling.

    ``SharedCustomers`` counts customers who bought from both, and ``EitherCustomers`` those who
    bought from at least one. The error in each is typically under 1% of ``EitherCustomers``.
    """
    enriched_df = enrich_with_multiplicity(
        *SourceCatalog(spark, data_dir).sales(), "SubCategory"
    )
    return sketches.estimate_customer_overlap(enriched_df, "SubCategory")
