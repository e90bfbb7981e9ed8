"""Recommend products a customer has not ordered yet, using cluster-based collaborative filtering.

Customers are clustered by purchase history. Each cluster ranks the whole catalogue by its members'
purchases, and a customer gets their cluster's top products, excluding those already purchased.
There are no pairwise product or customer comparisons, so the cost is linear in the number of
purchases, even for a guest account that has bought everything.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_exploded, repeated_join
from tillbook.operators.ordering import replicate_rows, with_row_numbers
from tillbook.storage.workspace import materialize

CLUSTER_IDS = range(8)
CLUSTERING_ITERATIONS = 3

# Pseudo-count of average buyers per product, which shrinks the affinities of rare products.
_SMOOTHING = 10

# Affinities are fixed-point integers, so their sums do not depend on the order of addition.
_AFFINITY_SCALE = 1_000_000


def recommend(lines: DataFrame, cutoff: date, top_k: int = 10) -> DataFrame:
    """Recommend ``top_k`` unpurchased products to each customer with orders before ``cutoff``.

    Returns ``CustomerID``, ``Place`` and ``ProductID``. A customer gets fewer recommendations only
    if they have already bought all other products.
    """
    purchases = lines.where(F.col("OrderDate") < cutoff).select(
        "CustomerID", "ProductID"
    )
    purchases = materialize(purchases.dropna().distinct(), "purchases")
    customers, products = cluster_customers_by_purchases(purchases)
    num_products = products.count()

    # For a customer with n purchases, the first n + top_k candidates contain enough new products.
    num_candidates = F.least(F.col("Owned") + top_k, F.lit(num_products))
    ranking_key = (F.col("Group") * num_products + F.col("Rank")).alias("Entry")
    candidates = replicate_rows(customers, num_candidates, "Rank").select(
        "CustomerID", ranking_key
    )
    rank_window = Window.partitionBy("CustomerID").orderBy("Entry")
    return (
        join_exploded(candidates, _rank_products_by_cluster(products), "Entry")
        .join(purchases.hint("merge"), ["CustomerID", "ProductID"], "left_anti")
        .select(
            "CustomerID", F.row_number().over(rank_window).alias("Place"), "ProductID"
        )
        .where(F.col("Place") <= top_k)
    )


def cluster_customers_by_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each customer to one of ``CLUSTER_IDS`` based on their distinct purchases.

    Clusters are seeded with the buyers of the best sellers. Each iteration gives products a higher
    affinity for clusters where they are overrepresented, then reassigns each customer to the
    cluster with the highest total affinity over their purchases.

    Returns the customers, with their cluster (``Group``) and product count (``Owned``), and the
    products, with their buyer count (``Buyers``) and an array of per-cluster counts (``InGroups``).
    """
    affinities = F.array(
        *(F.sum(F.col("Pulls")[cluster_id]) for cluster_id in CLUSTER_IDS)
    )
    best_cluster = (F.array_position(affinities, F.array_max(affinities)) - 1).alias(
        "Group"
    )
    with (
        repeated_join(purchases, "CustomerID") as join_on_customer,
        repeated_join(purchases, "ProductID") as join_on_product,
    ):
        products = _count_buyers(join_on_customer(_initialize_clusters(purchases)))
        for _ in range(CLUSTERING_ITERATIONS):
            grouped = join_on_product(_compute_cluster_affinities(products)).groupBy(
                "CustomerID"
            )
            customers = materialize(
                grouped.agg(best_cluster, F.count("*").alias("Owned")), "tastes"
            )
            products = _count_buyers(join_on_customer(customers))
    return customers, products


def _initialize_clusters(purchases: DataFrame) -> DataFrame:
    """Seed each customer's ``Group`` from the least popular best seller they bought, or -1 if none."""
    product_counts = (
        purchases.groupBy("ProductID").count().orderBy(F.desc("count"), "ProductID")
    )
    best_sellers = F.lit(
        [row.ProductID for row in product_counts.take(len(CLUSTER_IDS))]
    ).cast("array<string>")
    cluster_id = F.max(F.array_position(best_sellers, F.col("ProductID"))) - 1
    return purchases.groupBy("CustomerID").agg(cluster_id.alias("Group"))


def _count_buyers(purchases: DataFrame) -> DataFrame:
    buyers_by_cluster = F.array(
        *(F.count_if(F.col("Group") == cluster_id) for cluster_id in CLUSTER_IDS)
    )
    counts = F.count("*").alias("Buyers"), buyers_by_cluster.alias("InGroups")
    return materialize(purchases.groupBy("ProductID").agg(*counts), "buyers")


def _compute_cluster_affinities(products: DataFrame) -> DataFrame:
    """Score each product's buyer count per cluster against the count expected from cluster size."""
    buyers_by_cluster = [F.col("InGroups")[cluster_id] for cluster_id in CLUSTER_IDS]
    cluster_sizes = [
        1 + (size or 0) for size in products.agg(*map(F.sum, buyers_by_cluster)).first()
    ]
    assigned_buyers = F.col("Grouped")
    affinities = []
    for observed, size in zip(buyers_by_cluster, cluster_sizes):
        share = size / sum(cluster_sizes)
        excess = (observed - assigned_buyers * share) / (assigned_buyers + _SMOOTHING)
        affinities.append((excess * (_AFFINITY_SCALE / share**0.5)).cast("bigint"))
    with_totals = products.withColumn("Grouped", sum(buyers_by_cluster))
    return with_totals.select("ProductID", F.array(*affinities).alias("Pulls"))


def _rank_products_by_cluster(products: DataFrame) -> DataFrame:
    """Return the concatenated per-cluster rankings as ``ProductID`` and global row number ``Entry``.

    Products are ranked by buyer count within the cluster, then by overall buyer count.
    """
    buyers_by_cluster = F.posexplode("InGroups").alias("Group", "InGroup")
    cluster_products = products.select("ProductID", "Buyers", buyers_by_cluster)
    order_by = [F.asc("Group"), F.desc("InGroup"), F.desc("Buyers"), F.asc("ProductID")]
    return with_row_numbers(cluster_products, order_by, "Entry").select(
        "Entry", "ProductID"
    )
