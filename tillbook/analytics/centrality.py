"""PageRank on the product co-purchase graph.

Two products have one edge per shared basket, and each product distributes its score evenly across
its edges. Edges for small baskets are built once and never reshuffled, so each iteration moves only
a few values per product.

Large baskets have too many edges to enumerate. Instead, contributions are summed per basket, and
each product receives the totals of its baskets minus its own contributions. This takes two passes
over the items of those baskets, regardless of their size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.baskets import Baskets
from tillbook.operators.joins import repeated_join, repeated_link_join
from tillbook.storage.workspace import materialize

DAMPING = 0.85

_LARGE_BASKET_THRESHOLD = 32


def copurchase_rank(baskets: Baskets, iterations: int = 20) -> DataFrame:
    """Compute ``Neighbours`` and ``Score`` per connected product. Scores start equal and sum to 1."""
    connected_df = baskets.products.where(F.col("Companions") > 0)
    nodes_df = connected_df.select("Product", "Companions")
    node_count = connected_df.count()
    uniform_score = 1 / max(node_count, 1)
    memberships_df = _build_basket_memberships(baskets)

    score = ((1 - DAMPING) * uniform_score + DAMPING * F.sum("Gift")).alias("Score")
    out_degree = F.max("Companions").alias("Companions")
    scores_df = nodes_df.withColumn("Score", F.lit(uniform_score))
    with (
        repeated_link_join(
            _build_small_basket_edges(baskets), "Product", "Taker", node_count
        ) as join_edges,
        repeated_join(memberships_df, "Product") as join_on_product,
        repeated_join(memberships_df, "Basket") as join_on_basket,
    ):
        for _ in range(iterations):
            contribs_df = scores_df.select(
                "Product", (F.col("Score") / F.col("Companions")).alias("Gift")
            )
            edge_contribs_df = join_edges(contribs_df).select(
                F.col("Taker").alias("Product"), "Gift"
            )
            basket_totals_df = (
                join_on_product(contribs_df)
                .groupBy("Basket")
                .agg(F.sum("Gift").alias("Pot"))
            )
            basket_contribs_df = join_on_basket(basket_totals_df).select(
                "Product", F.col("Pot") * F.col("Times")
            )
            incoming_df = edge_contribs_df.union(basket_contribs_df).unionByName(
                nodes_df, allowMissingColumns=True
            )
            scores_df = materialize(
                incoming_df.groupBy("Product").agg(score, out_degree), "rank-scores"
            )
    return (
        connected_df.join(scores_df.hint("merge"), "Product")
        .join(baskets.neighbour_counts().hint("merge"), "ProductID")
        .select("ProductID", "Neighbours", "Score")
    )


def _build_small_basket_edges(baskets: Baskets) -> DataFrame:
    """Build directed edges from ``Product`` to ``Taker``, one for each small basket they share."""
    small_items_df = baskets.items.where(F.col("Size") <= _LARGE_BASKET_THRESHOLD)
    return (
        small_items_df.repartition("Basket")
        .groupBy("Basket")
        .agg(F.collect_list("Product").alias("Products"))
        .select("Products", F.explode("Products").alias("Product"))
        .select("Product", F.explode("Products").alias("Taker"))
        .where(F.col("Product") != F.col("Taker"))
    )


def _build_basket_memberships(baskets: Baskets) -> DataFrame:
    """Map products to their large baskets, with a weight (``Times``) for each basket's total.

    Real baskets have weight 1. Each product also gets a synthetic basket containing only itself,
    weighted by the negative of its real basket count. This subtracts its own contributions without
    joining the scores a second time.
    """
    real_df = baskets.items.where(F.col("Size") > _LARGE_BASKET_THRESHOLD).withColumn(
        "Times", F.lit(1)
    )
    synthetic_df = real_df.groupBy("Product").agg((-F.count("*")).alias("Times"))
    synthetic_df = synthetic_df.withColumn("Basket", -1 - F.col("Product"))
    columns = "Basket", "Product", "Times"
    return materialize(
        real_df.select(*columns).union(synthetic_df.select(*columns)), "rank-members"
    )
