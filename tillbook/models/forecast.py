"""Forecast monthly profit per category with a linear trend and multiplicative seasonality.

A single category is too noisy to estimate seasonality from, so the seasonal factors come from the
shop-wide series, which has one value per month. Intercept and slope are fitted per category in Spark.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null, total
from tillbook.storage.workspace import materialize

_SEASON_REFINEMENTS = 10


def forecast_year(enriched: DataFrame, year: int, training_years: int = 4) -> DataFrame:
    """Return ``ActualProfit`` and ``ForecastProfit`` per category and ``MonthStart`` in ``year``.

    Trains on the preceding ``training_years`` only, and forecasts only the categories seen in them.
    ``enriched`` holds order lines with ``Copies``, as returned by ``enrich_with_multiplicity``.
    """
    num_months = 12 * training_years
    monthly = _monthly_profit(enriched, first_year=year - training_years)
    history = monthly.where(F.col("Month").between(0, num_months - 1))
    seasonality = _seasonal_factors(_total_profit_series(history, num_months))
    intercept, slope = map(_weighted_profit, _trend_weights(seasonality, num_months))
    horizon = (
        history.groupBy("Category")
        .agg(intercept.alias("Level"), slope.alias("Growth"))
        .select("*", F.posexplode(F.lit(seasonality.tolist())).alias("Ahead", "Season"))
        .withColumn("Month", num_months + F.col("Ahead"))
    )
    trend = F.col("Level") + F.col("Growth") * F.col("Month")
    return horizon.join(monthly, ["Category", "Month"], "left").select(
        "Category",
        F.add_months(F.lit(date(year, 1, 1)), "Ahead").alias("MonthStart"),
        zero_if_null(F.col("Profit")).alias("ActualProfit"),
        (trend * F.col("Season")).alias("ForecastProfit"),
    )


def _monthly_profit(enriched: DataFrame, first_year: int) -> DataFrame:
    """Aggregate ``Profit`` by category and ``Month``, where 0 is January of ``first_year``."""
    month_index = (F.year("OrderDate") - first_year) * 12 + F.month("OrderDate") - 1
    grouped = enriched.where(F.isnotnull("Category")).groupBy(
        "Category", month_index.alias("Month")
    )
    profit = zero_if_null(total("Profit", times="Copies")).alias("Profit")
    return materialize(grouped.agg(profit), "monthly-profit")


def _total_profit_series(history: DataFrame, num_months: int) -> np.ndarray:
    profit_by_month = dict(history.groupBy("Month").agg(F.sum("Profit")).collect())
    return np.array(
        [profit_by_month.get(month, 0) for month in range(num_months)], dtype=float
    )


def _weighted_profit(weights: np.ndarray) -> Column:
    return F.sum(F.lit(weights.tolist())[F.col("Month")] * F.col("Profit"))


def _trend_weights(seasonality: np.ndarray, num_months: int) -> np.ndarray:
    """Return a two-row weight matrix that maps a monthly series to its trend intercept and slope.

    Least squares is linear in the data, so the same weights apply to every category, and months
    without sales need no row.
    """
    factors = np.resize(seasonality, num_months)
    return np.linalg.pinv(np.column_stack([factors, factors * np.arange(num_months)]))


def _seasonal_factors(series: np.ndarray) -> np.ndarray:
    """Estimate twelve monthly factors by alternating least squares on trend and seasonality."""
    seasonality = np.ones(12)
    for _ in range(_SEASON_REFINEMENTS):
        intercept, slope = _trend_weights(seasonality, len(series)) @ series
        trend = (intercept + slope * np.arange(len(series))).reshape(-1, 12)
        numerator = (series.reshape(-1, 12) * trend).sum(axis=0)
        denominator = (trend**2).sum(axis=0)
        seasonality = np.divide(
            numerator, denominator, out=np.ones(12), where=denominator > 0
        )
    return seasonality
