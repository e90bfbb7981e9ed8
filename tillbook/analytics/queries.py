"""Analytics queries over a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import baskets, breakdowns, centrality, customers, products
from tillbook.functions.money import cast_decimals_to_double
from tillbook.plans.counted import enrich_with_multiplicity
from tillbook.plans.stages import with_year
from tillbook.sources.delivered import SourceCatalog


def profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up profit by year, category and sub-category, with subtotals and a grand total.

    ``Depth`` is the number of grouping columns, which distinguishes a subtotal from a null label.
    """
    enriched_df = with_year(
        _load_enriched_lines(spark, data_dir, "Category", "SubCategory")
    )
    return cast_decimals_to_double(
        breakdowns.compute_subtotals(enriched_df, ["Year", "Category", "SubCategory"])
    )


def profit_cube_country_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit, orders and customers for every combination of year, country and segment.

    ``GroupedBy`` lists a row's grouping columns, or is 'total'. Orders and customers are exact
    distinct counts, so they cannot be derived by summing finer-grained rows.
    """
    enriched_df = with_year(_load_enriched_lines(spark, data_dir, "Country", "Segment"))
    return cast_decimals_to_double(
        breakdowns.build_market_cube(enriched_df, ["Year", "Country", "Segment"])
    )


def subcategory_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sub-category's profit with the prior year.

    ``Growth`` is the change divided by the absolute prior profit, so a shrinking loss counts as
    growth. It is null when there is no prior profit. Lines without a valid date are excluded.
    """
    enriched_df = _load_enriched_lines(spark, data_dir, "Category", "SubCategory")
    return cast_decimals_to_double(
        breakdowns.year_over_year(enriched_df, ["Category", "SubCategory"])
    )


def margin_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, margin and loss-making lines by category and discount band.

    Shows which discounts are unprofitable. The bands are 'none', 'low' (up to 20%), 'medium' (up to
    40%) and 'high'. Returns and lines missing a price, discount or profit are excluded.
    """
    return cast_decimals_to_double(
        breakdowns.margin_by_band(_load_enriched_lines(spark, data_dir, "Category"))
    )


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order-to-ship days by year and ship mode, with exact percentiles.

    Lines with an invalid date or a ship date before the order date are excluded. Percentiles use
    the nearest-rank method, without interpolation.
    """
    return breakdowns.compute_lead_times(
        SourceCatalog(spark, data_dir).read("order_lines")
    )


def customer_profit_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by profit, with their cumulative share of the total.

    Shows how much the business depends on a few accounts. Customers with equal profit share a rank.
    The cumulative share can exceed 1 before loss-making customers bring it back down.
    """
    return cast_decimals_to_double(
        customers.compute_pareto_curve(_load_enriched_lines(spark, data_dir))
    )


def customer_trailing_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily, trailing 90-day and year-to-date profit.

    Returns one row per customer and order date, with the days since the previous order, to help
    identify growing accounts and churn risk.
    """
    return cast_decimals_to_double(
        customers.compute_trailing_profit(SourceCatalog(spark, data_dir).lines())
    )


def customer_cohort_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and profit by month of first order.

    Returns one row per ``CohortMonth`` and ``MonthsSince``. ``Retention`` is the fraction of the
    cohort that ordered in that month.
    """
    return cast_decimals_to_double(
        customers.compute_cohort_metrics(SourceCatalog(spark, data_dir).lines())
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least profitable products per category and year.

    ``Side`` is 'best' or 'worst', and ``Place`` is the 1-based rank within each list. These are
    candidates for promotion, or for repricing or delisting.
    """
    return cast_decimals_to_double(
        products.rank_top_and_bottom_products(
            _load_enriched_lines(spark, data_dir, "Category")
        )
    )


def dormant_products(
    spark: SparkSession, data_dir: str, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Return catalogue products with no orders on or after ``since``, including those never sold.

    These are candidates for delisting. Each row has the product's lifetime line count and profit,
    and its last order date.
    """
    sources = SourceCatalog(spark, data_dir)
    return cast_decimals_to_double(
        products.dormant(sources.lines(), sources.products(), since)
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs with their lift.

    Includes pairs that share at least three orders. A ``Lift`` of 1 means the products co-occur as
    often as expected by chance; a high value suggests displaying them together.
    """
    return baskets.Baskets.of(SourceCatalog(spark, data_dir).lines()).frequent_pairs()


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph.

    ``Score`` is the PageRank after twenty iterations, with edges weighted by shared orders. Central
    products drive cross-sales. Products that are only ever ordered alone are excluded.
    """
    return centrality.copurchase_rank(
        baskets.Baskets.of(SourceCatalog(spark, data_dir).lines())
    )


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of sub-categories, as candidates for bundles.

    An itemset must appear in at least five orders and have a ``Support`` of at least 0.2% of orders.
    """
    sources = SourceCatalog(spark, data_dir)
    return baskets.find_frequent_subcategories(sources.lines(), sources.products())


def _load_enriched_lines(
    spark: SparkSession, data_dir: str, *dimension_cols: str
) -> DataFrame:
    return enrich_with_multiplicity(
        *SourceCatalog(spark, data_dir).sales(), *dimension_cols
    )
