"""Segment customers by order recency, order frequency and profit."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.customers import filter_attributable_lines
from tillbook.functions.money import zero_if_null, total
from tillbook.session import get_shuffle_partitions
from tillbook.storage.workspace import materialize

_FEATURE_COLUMNS = ("RecencyDays", "Orders", "Profit")
_MIN_PARTITION_ROWS = 10_000


def customer_value(lines: DataFrame, as_of: date) -> DataFrame:
    """Return days since the last order, distinct order count and total profit per customer."""
    return (
        filter_attributable_lines(lines)
        .groupBy("CustomerID")
        .agg(
            F.date_diff(F.lit(as_of), F.max("OrderDate")).alias("RecencyDays"),
            F.count_distinct("OrderID").alias("Orders"),
            zero_if_null(total("Profit")).alias("Profit"),
        )
    )


def cluster_customers_by_value(
    lines: DataFrame, as_of: date, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return the ``customer_value`` metrics with each customer's k-means ``Cluster``.

    The metrics are heavy-tailed and profit can be negative, so they get a signed log transform and
    are then standardised to carry equal weight.
    """
    metrics = materialize(customer_value(lines, as_of), "customer-value")
    num_customers = metrics.count()
    if num_customers == 0:
        return metrics.withColumn("Cluster", F.lit(0))
    log_features = F.array(
        *(F.signum(name) * F.log1p(F.abs(name)) for name in _FEATURE_COLUMNS)
    )
    stages = [
        StandardScaler(inputCol="logged", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="Cluster"
        ),
    ]
    features_df = metrics.withColumn("logged", array_to_vector(log_features))
    # K-means initialisation depends on row placement, so the seed alone is not enough to reproduce it.
    num_partitions = min(
        1 + num_customers // _MIN_PARTITION_ROWS,
        get_shuffle_partitions(lines.sparkSession),
    )
    train_df = features_df.repartition(
        num_partitions, "CustomerID"
    ).sortWithinPartitions("CustomerID")
    return (
        Pipeline(stages=stages)
        .fit(train_df)
        .transform(features_df)
        .select(*metrics.columns, "Cluster")
    )
