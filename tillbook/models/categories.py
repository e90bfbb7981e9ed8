"""Predict a product's category from its name.

Most words in a name (brand, finish, size) carry no signal about the category, while one (the product
type) nearly determines it. The model is therefore a decision list: the word with the highest
confidence wins. The rules are stored in a distributed table that grows with the vocabulary.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_lookups
from tillbook.operators.picks import max_row_per_key
from tillbook.storage.workspace import materialize

log = logging.getLogger(__name__)

# Pseudo-count of misclassifications per word, which avoids overconfidence in rare words.
_SMOOTHING = 2


def predict_categories(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``PredictedCategory`` to named products, using rules learned from ``train_df``.

    Names with no known word fall back to the most frequent category. The prediction is null only if
    there are no labelled training rows.
    """
    labelled = train_df.where(F.isnotnull("Category"))
    majority_class = (
        labelled.groupBy("Category")
        .count()
        .orderBy(F.desc("count"), "Category")
        .first()
    )
    word_counts = (
        labelled.select(_explode_distinct_words(), "Category")
        .groupBy("Word", "Category")
        .count()
    )
    confidence = (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("Trust")
    rules = materialize(
        max_row_per_key(word_counts, ["Word"], ["count"], confidence), "category-words"
    )

    words = (
        products.select("ProductName")
        .distinct()
        .select("ProductName", _explode_distinct_words())
    )
    name_predictions = (
        join_lookups(words, {"Word": rules})
        .groupBy("ProductName")
        .agg(F.max_by("Category", F.struct("Trust", "Word")).alias("PredictedCategory"))
    )
    predictions = join_lookups(
        products, {"ProductName": materialize(name_predictions, "verdicts")}, "left"
    )
    return (
        predictions.fillna({"PredictedCategory": majority_class.Category})
        if majority_class
        else predictions
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Log and return the classification accuracy over rows with a known category."""
    is_correct = (F.col("Category") == F.col("PredictedCategory")).cast("int")
    (score,) = predictions.agg(F.avg(is_correct)).first()
    log.info("accuracy of the predicted categories: %s", score)
    return score


def _explode_distinct_words() -> Column:
    words = F.regexp_extract_all(F.lower("ProductName"), F.lit(r"([\p{L}\p{M}]+)"))
    return F.explode(F.array_distinct(words)).alias("Word")
