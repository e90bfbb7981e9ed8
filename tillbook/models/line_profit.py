"""Predict an order line's profit and probability of loss from features known at order time.

Both models treat a line's margin as a baseline for its product type, minus the discount, minus a
shipping cost that affects small lines more. Lines with the same features and label are aggregated
into one weighted sample before fitting, so the solvers iterate over a small table and the lines are
scanned only twice: once for training and once for scoring.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_lookups
from tillbook.operators.picks import first_row_per_key
from tillbook.storage.workspace import materialize

log = logging.getLogger(__name__)

_LINE_KEYS = ("RowID", "OrderID", "ProductID")
_FEATURE_COLUMNS = (
    "Category",
    "SubCategory",
    "ProductKind",
    "ShipMode",
    "Shipping",
    "Cut",
    "CutLevel",
)

# Feature hashing bounds the model size regardless of categorical cardinality.
_NUM_HASHED_FEATURES = 512

# Cauchy loss scale: a margin residual of this size gets half weight, an extreme outlier almost none.
_MARGIN_SCALE = 0.5
_IRLS_ITERATIONS = 3


@dataclass(frozen=True)
class PredictionResult:
    """Test set predictions and their mean error over the labelled rows."""

    lines: DataFrame
    error: float | None


def predict_losses(
    lines: DataFrame, products: DataFrame, cutoff: date
) -> PredictionResult:
    """Return ``IsLoss`` and ``LossProbability`` for lines on or after ``cutoff``, with the MSE."""
    train_df, test_df = _train_test_split(lines, products, cutoff)
    is_loss = F.col("Profit") < 0
    # A return reverses a sale, so flip its label: it is a loss exactly when the sale was profitable.
    is_return = F.coalesce(F.col("Quantity") < 0, F.lit(False))
    sale_loss_label = (is_loss != is_return).cast("double").alias("label")
    samples = train_df.groupBy(*_FEATURE_COLUMNS, sale_loss_label).agg(
        F.count("*").alias("weight")
    )
    samples = materialize(samples, "training-cells")
    if samples.isEmpty():
        probability = F.lit(0.5)
    else:
        test_df = _fit_pipeline(
            LogisticRegression(regParam=1e-4, maxIter=40), samples
        ).transform(test_df)
        sale_loss_probability = vector_to_array("probability")[1]
        probability = F.when(is_return, 1 - sale_loss_probability).otherwise(
            sale_loss_probability
        )
    scored = test_df.select(
        *_LINE_KEYS, is_loss.alias("IsLoss"), probability.alias("LossProbability")
    )
    residual = F.col("LossProbability") - F.col("IsLoss").cast("double")
    return _evaluate_predictions(
        scored, residual * residual, "mean squared error of the loss probability"
    )


def predict_profits(
    lines: DataFrame, products: DataFrame, cutoff: date
) -> PredictionResult:
    """Return ``Profit`` and ``PredictedProfit`` for lines on or after ``cutoff``, with the MAE.

    The predicted margin is multiplied by the line's gross value, or by a typical value if missing.
    Margins are fitted with a robust loss, weighting each line by the log of its gross value.
    """
    train_df, test_df = _train_test_split(lines, products, cutoff)
    margin = _finite_or_null(F.rint(F.try_divide("Profit", "Gross") * 100) / 100).alias(
        "label"
    )
    samples = train_df.groupBy(*_FEATURE_COLUMNS, margin).agg(
        F.sum(F.log1p(F.abs("Gross"))).alias("Importance"), F.count("*").alias("Lines")
    )
    samples = materialize(samples.dropna(subset="label"), "training-cells")
    model = _fit_margins(samples)
    if model is None:
        predicted = F.lit(0.0)
    else:
        (typical_gross,) = samples.agg(
            F.expm1(F.sum("Importance") / F.sum("Lines"))
        ).first()
        test_df = model.transform(test_df)
        estimate, fallback = (
            gross * F.col("prediction") for gross in (F.col("Gross"), typical_gross)
        )
        predicted = F.coalesce(
            _finite_or_null(estimate), _finite_or_null(fallback), F.lit(0.0)
        )
    scored = test_df.select(*_LINE_KEYS, "Profit", predicted.alias("PredictedProfit"))
    residual = F.col("PredictedProfit") - F.col("Profit")
    return _evaluate_predictions(
        scored, F.abs(residual), "mean absolute error of the predicted profit"
    )


def _train_test_split(
    lines: DataFrame, products: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Add features and ``Gross``, then split at ``cutoff``. Training rows must have a profit."""
    product_categories = first_row_per_key(
        products.select("ProductID", "Category", "SubCategory"), "ProductID"
    )
    gross_bucket = F.floor(F.log2(1 + F.abs("Gross")))
    # atan is near-linear for realistic discounts and bounded, which limits the leverage of outliers.
    bounded_discount = F.rint(F.atan("Discount") * 100) / 100
    features = {
        "ProductKind": F.concat_ws("/", "Category", "SubCategory"),
        "Shipping": F.concat_ws("/", "ShipMode", gross_bucket),
        "Cut": bounded_discount,
        "CutLevel": F.coalesce(bounded_discount.cast("string"), F.lit("unknown")),
    }
    features_df = (
        join_lookups(lines, {"ProductID": product_categories}, "left")
        .withColumn("Gross", _finite_or_null(F.col("Quantity") * F.col("Price")))
        .withColumns(features)
    )
    is_train = (F.col("OrderDate") < cutoff) & F.isnotnull("Profit")
    return features_df.where(is_train), features_df.where(F.col("OrderDate") >= cutoff)


def _finite_or_null(value: Column) -> Column:
    """Replace non-finite values, such as the result of an overflow, with null."""
    return F.when(F.abs(value) < math.inf, value)


def _fit_margins(samples: DataFrame) -> PipelineModel | None:
    """Minimise the Cauchy loss with IRLS. Return None if no sample has a positive weight."""
    model = None
    scored = samples.withColumn("prediction", F.lit(0.0))
    scaled_residual = (F.col("label") - F.col("prediction")) / _MARGIN_SCALE
    weight = (F.col("Importance") / (1 + scaled_residual * scaled_residual)).alias(
        "weight"
    )
    for _ in range(_IRLS_ITERATIONS):
        weighted = scored.select(*samples.columns, weight).where(F.col("weight") > 0)
        if weighted.isEmpty():
            break
        model = _fit_pipeline(
            LinearRegression(solver="normal", regParam=1e-4), weighted
        )
        scored = model.transform(samples)
    return model


def _fit_pipeline(
    estimator: LogisticRegression | LinearRegression, samples: DataFrame
) -> PipelineModel:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
    )
    return Pipeline(stages=[hasher, estimator.setWeightCol("weight")]).fit(samples)


def _evaluate_predictions(
    scored: DataFrame, error: Column, metric_name: str
) -> PredictionResult:
    scored = materialize(scored, "scored-lines")
    (mean_error,) = scored.agg(F.avg(error)).first()
    log.info("%s: %s", metric_name, mean_error)
    return PredictionResult(scored, mean_error)
