"""Regress margin on discount to estimate break-even discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.breakdowns import filter_priced_sales
from tillbook.functions.money import sum_columns

# Sufficient statistics for the regression, where X is the discount and Y is the margin.
_SUMS = ("Lines", "X", "Y", "XX", "XY")


def fit_break_even_discounts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares line of margin on discount per sub-category and find its zero crossing.

    Margin is profit divided by the undiscounted line value. A sub-category needs at least two
    distinct discounts to be fitted, and a negative slope to have a ``BreakEvenDiscount``.

    The fit needs only a few sums, which are pre-aggregated by product before joining ``products``.
    """
    sales = filter_priced_sales(lines).where(F.col("Price") > 0)
    margin = F.col("Profit") / (F.col("Quantity") * F.col("Price"))
    x = F.col("X")
    y = F.col("Y")
    count = F.col("Lines")
    points = sales.withColumns({"X": F.col("Discount"), "Y": margin}).withColumns(
        {
            "Lines": F.lit(1),
            "XX": x * x,
            "XY": x * y,
            "MinX": x,
            "MaxX": x,
            "MinY": y,
            "MaxY": y,
        }
    )
    agg_exprs = [
        *sum_columns(*_SUMS),
        *(F.min(name).alias(name) for name in ("MinX", "MinY")),
        *(F.max(name).alias(name) for name in ("MaxX", "MaxY")),
    ]
    product_categories = products.groupBy(
        "ProductID", "Category", "SubCategory"
    ).count()
    subcategory_stats = (
        points.groupBy("ProductID")
        .agg(*agg_exprs)
        .join(product_categories, "ProductID")
        .withColumns({name: F.col(name) * F.col("count") for name in _SUMS})
        .groupBy("Category", "SubCategory")
        .agg(*agg_exprs)
    )
    # Force a zero slope when the margin is constant, regardless of rounding error in the sums.
    ols_slope = F.try_divide(F.col("XY") - x * y / count, F.col("XX") - x * x / count)
    slope = F.when(F.col("MinY") == F.col("MaxY"), 0.0).otherwise(ols_slope)
    intercept = (y - slope * x) / count
    return subcategory_stats.where(F.col("MinX") < F.col("MaxX")).select(
        "Category",
        "SubCategory",
        "Lines",
        intercept.alias("Intercept"),
        slope.alias("Slope"),
        F.when(slope < 0, -intercept / slope).alias("BreakEvenDiscount"),
    )
