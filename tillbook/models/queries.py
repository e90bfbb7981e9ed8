"""Entry points that run the models on a directory of source tables, with holdout evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import cast_decimals_to_double
from tillbook.models import (
    categories,
    discounts,
    forecast,
    line_profit,
    recommendations,
    segments,
)
from tillbook.plans.counted import enrich_with_multiplicity
from tillbook.sources.delivered import SourceCatalog

# Models are trained on orders before this date and evaluated on orders on or after it.
CUTOFF = date(2024, 1, 1)


def loss_line_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted loss probability and actual outcome for each held-out order line.

    Intended for reviewing a discount before the order ships. A logistic regression is trained on
    the lines before ``cutoff``, and its error on the remaining lines is logged.
    """
    catalog = SourceCatalog(spark, data_dir)
    return line_profit.predict_losses(catalog.lines(), catalog.products(), cutoff).lines


def line_profit_regression(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the profit of each held-out order line, to impute missing values and spot anomalies.

    A linear margin model is trained on the lines before ``cutoff``, and its error on the remaining
    lines is logged. A line gets a prediction even if its price or product is unknown.
    """
    catalog = SourceCatalog(spark, data_dir)
    return line_profit.predict_profits(
        catalog.lines(), catalog.products(), cutoff
    ).lines


def break_even_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discount on margin and the break-even discount per sub-category.

    ``Intercept`` and ``Slope`` define the least-squares line of margin on discount.
    ``BreakEvenDiscount`` is its zero crossing: the largest discount that sales should grant.
    """
    catalog = SourceCatalog(spark, data_dir)
    return discounts.fit_break_even_discounts(catalog.lines(), catalog.products())


def monthly_profit_forecast(
    spark: SparkSession, data_dir: str, year: int = CUTOFF.year
) -> DataFrame:
    """Return a twelve-month profit forecast per category alongside the actuals.

    The forecast for ``year`` extrapolates the trend and seasonality of the preceding four years.
    Orders from ``year`` itself are excluded from training.
    """
    enriched = enrich_with_multiplicity(
        *SourceCatalog(spark, data_dir).sales(), "Category"
    )
    return cast_decimals_to_double(forecast.forecast_year(enriched, year))


def customer_value_clusters(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and profit.

    The segments come from k-means and are intended for customer targeting. Cluster IDs are not
    ordinal. Recency is measured relative to ``as_of``.
    """
    return cast_decimals_to_double(
        segments.cluster_customers_by_value(
            SourceCatalog(spark, data_dir).lines(), as_of
        )
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the ten highest-ranked products that each customer has not ordered yet.

    Only orders before ``cutoff`` are used, leaving later orders as a holdout set for evaluation.
    """
    return recommendations.recommend(SourceCatalog(spark, data_dir).lines(), cutoff)


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of every named product from its name.

    Products whose ID ends in 0 or 5 form the holdout set (``Withheld``) used to measure accuracy.
    """
    is_holdout = F.coalesce(F.col("ProductID").rlike(r"[05]\z"), F.lit(False)).alias(
        "Withheld"
    )
    products = (
        SourceCatalog(spark, data_dir)
        .products("Product Name")
        .where(F.isnotnull("ProductName"))
    )
    products = products.select("ProductID", "ProductName", "Category", is_holdout)
    predictions = categories.predict_categories(
        products, products.where(~F.col("Withheld"))
    )
    categories.accuracy(predictions.where("Withheld"))
    return predictions.select(*products.columns, "PredictedCategory")
