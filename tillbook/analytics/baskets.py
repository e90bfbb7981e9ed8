"""Market basket analysis.

A basket is the set of products in one order. Most are small, and their pairs are counted in the
task that generates them. A bulk order, however, may cover the whole catalogue and has too many
pairs to enumerate. Pair generation therefore excludes each product from its own largest bulk
baskets (prefix filtering), and those co-occurrences are looked up afterwards. Results are exact.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide
from tillbook.operators.joins import join_lookups
from tillbook.operators.ordering import with_row_numbers
from tillbook.operators.pairs import BLOCK_SIZE, count_cooccurrences, count_pairs
from tillbook.storage.workspace import materialize

BULK_BASKET_THRESHOLD = BLOCK_SIZE

# A product's surrogate key encodes how many bulk baskets contain it, capped at this value.
_BULK_COUNT_CAP = 3


@dataclass(frozen=True)
class Baskets:
    """Basket tables derived from order lines.

    ``products`` has one row per ``ProductID`` with its surrogate key (``Product``), order count
    (``Orders``), multi-product order count (``SharedOrders``) and the number of other items in its
    baskets, including repeats (``Companions``). ``sizes`` has each ``Basket`` key and its ``Size``.
    ``items`` has ``Basket``, ``Size`` and ``Product`` for multi-product baskets, and ``bulk`` is
    the subset of ``items`` in bulk baskets.
    """

    items: DataFrame
    bulk: DataFrame
    products: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> "Baskets":
        """Build and materialize the basket tables from order lines."""
        items_df = materialize(
            lines_df.select("OrderID", "ProductID").dropna().distinct(), "baskets"
        )
        sizes_df = items_df.groupBy("OrderID").agg(F.count("*").alias("Size"))
        sizes_df = materialize(
            sizes_df.withColumn("Basket", F.monotonically_increasing_id()), "sizes"
        )
        items_df = materialize(
            join_lookups(items_df, {"OrderID": sizes_df}).drop("OrderID"), "sized-items"
        )
        products_df = materialize(_index_products(items_df), "basket-products")
        lookups = {"ProductID": products_df.select("ProductID", "Product")}
        items_df = join_lookups(items_df.where(F.col("Size") > 1), lookups).drop(
            "ProductID"
        )
        items_df = materialize(items_df, "basket-items")
        bulk_df = materialize(
            items_df.where(F.col("Size") > BULK_BASKET_THRESHOLD), "bulk-items"
        )
        return cls(items_df, bulk_df, products_df, sizes_df)

    def frequent_pairs(self, min_baskets: int = 3) -> DataFrame:
        """Return product pairs that share at least ``min_baskets`` baskets, with their lift.

        A frequent pair still co-occurs after excluding each product from its ``min_baskets - 1``
        largest bulk baskets. Every missed basket is among the exclusions of the product with the
        smallest excluded basket, so only that product's exclusions are looked up.
        """
        excluded_df = self._largest_baskets(min_baskets - 1)
        frequent_df = self.products.where(F.col("SharedOrders") >= min_baskets)
        frequent_df = materialize(
            frequent_df.join(excluded_df, "Product", "left"), "frequent-products"
        )
        in_prefix = ~F.coalesce(
            F.array_contains("Largest.Basket", F.col("Basket")), F.lit(False)
        )
        prefix_df = join_lookups(self.bulk, {"Product": frequent_df}).where(in_prefix)
        prefix_df = materialize(prefix_df.select(*self.items.columns), "basket-members")
        candidates_df = count_pairs(
            self._ordinary().union(prefix_df), "Basket", "Product", F.col("Size")
        )
        # Most pairs are pruned in the task that counted them, as no lookup could make them frequent.
        max_missed = _max_shared_bulk_baskets()
        candidates_df = candidates_df.where(
            (F.col("Groups") + max_missed >= min_baskets)
            | (max_missed == _BULK_COUNT_CAP)
        )
        # Spark underestimates the number of pairs and might broadcast them without the merge hint.
        details_df = frequent_df.select(
            "Product", F.struct("ProductID", "Orders"), "Largest"
        )
        pairs_df = candidates_df.join(
            details_df.toDF("A", "AboutA", "OfA").hint("merge"), "A"
        )
        pairs_df = pairs_df.join(
            details_df.toDF("B", "AboutB", "OfB").hint("merge"), "B"
        )
        a_has_lower_cutoff = F.array_min("OfA") < F.array_min("OfB")
        excluded_baskets = F.when(a_has_lower_cutoff, F.col("OfA.Basket")).otherwise(
            F.col("OfB.Basket")
        )
        other_product = F.when(a_has_lower_cutoff, F.col("B")).otherwise(F.col("A"))
        for index in range(min_baskets - 1):
            probe_df = pairs_df.withColumns(
                {"Basket": F.get(excluded_baskets, index), "Product": other_product}
            )
            joined_df = probe_df.join(self.bulk, ["Basket", "Product"], "left")
            match_count = F.isnotnull("Size").cast("int")
            pairs_df = joined_df.withColumn(
                "Groups", F.col("Groups") + match_count
            ).drop("Size")
        a = F.least("AboutA", "AboutB")
        b = F.greatest("AboutA", "AboutB")
        lift = safe_divide(
            F.col("Groups") * float(self.sizes.count()),
            a["Orders"].cast("double") * b["Orders"],
        )
        return (
            pairs_df.where(F.col("Groups") >= min_baskets)
            .select(
                a["ProductID"], b["ProductID"], "Groups", a["Orders"], b["Orders"], lift
            )
            .toDF("ProductA", "ProductB", "Together", "OrdersA", "OrdersB", "Lift")
        )

    def neighbour_counts(self) -> DataFrame:
        """Count distinct co-purchased products (``Neighbours``) for each product that has any.

        Pairs that cannot share a bulk basket are counted in the task that generates them.
        """
        pairs_df = count_pairs(self._ordinary(), "Basket", "Product", F.col("Size"))
        non_bulk_pairs_df = pairs_df.where(_max_shared_bulk_baskets() == 0)
        endpoints_df = non_bulk_pairs_df.select(F.explode(F.array("A", "B")), F.lit(1))
        partial_counts_df = self._bulk_neighbours().union(endpoints_df)
        counts_df = partial_counts_df.groupBy("Product").agg(
            F.sum("Found").alias("Neighbours")
        )
        return counts_df.join(self.products.hint("merge"), "Product").select(
            "ProductID", "Neighbours"
        )

    def _bulk_neighbours(self) -> DataFrame:
        """Return partial neighbour counts (``Found``) among products that appear in bulk baskets.

        A product's neighbours are the rest of its largest basket, plus co-purchased products
        outside it. Baskets whose products all have the same largest basket add no neighbours and
        are skipped. The caller sums the counts per product.
        """
        largest_df = self._largest_baskets(1).select("Product", F.inline("Largest"))
        largest_df = materialize(
            largest_df.toDF("Product", "HomeSize", "Home"), "largest-baskets"
        )
        base_counts_df = largest_df.select(
            "Product", (F.col("HomeSize") - 1).alias("Found")
        )
        if largest_df.isEmpty():
            return base_counts_df
        members_df = join_lookups(self.items, {"Product": largest_df})
        members_df = materialize(
            members_df.select("Basket", "Product", "Home"), "basket-members"
        )
        basket_flags_df = members_df.groupBy("Basket").agg(
            (F.min("Home") < F.max("Home")).alias("Mixed")
        )
        members_df = materialize(
            join_lookups(members_df, {"Basket": basket_flags_df.where("Mixed")}),
            "visitors",
        )
        pairs_df = count_cooccurrences(
            members_df, "Basket", "Product", F.col("Basket") != F.col("Home")
        )
        bulk_members_df = self.bulk.select("Basket", "Product").toDF("Home", "B")
        extra_neighbours_df = pairs_df.join(
            largest_df.withColumnRenamed("Product", "A"), "A"
        )
        extra_neighbours_df = extra_neighbours_df.join(
            bulk_members_df, ["Home", "B"], "left_anti"
        ).select("A", F.lit(1))
        return base_counts_df.union(extra_neighbours_df)

    def _ordinary(self) -> DataFrame:
        return self.items.where(F.col("Size") <= BULK_BASKET_THRESHOLD)

    def _largest_baskets(self, top_n: int) -> DataFrame:
        """Return each product's ``top_n`` largest bulk baskets as a ``Largest`` array of structs.

        Spark applies the limit in each task before the shuffle, so popular products cause no skew.
        """
        rank_window = Window.partitionBy("Product").orderBy(
            F.desc("Size"), F.desc("Basket")
        )
        return (
            self.bulk.withColumn("Place", F.row_number().over(rank_window))
            .where(F.col("Place") <= top_n)
            .groupBy("Product")
            .agg(
                F.sort_array(F.collect_list(F.struct("Size", "Basket"))).alias(
                    "Largest"
                )
            )
        )


def find_frequent_subcategories(
    lines_df: DataFrame,
    products_df: DataFrame,
    min_support: Fraction = Fraction(2, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Find all frequent itemsets of sub-categories using parallel FP-growth.

    An order's itemset is bounded by the number of sub-categories, regardless of its line count.
    """
    subcategories_df = (
        products_df.select("ProductID", "SubCategory").dropna().distinct()
    )
    joined_df = join_lookups(
        lines_df.where(F.isnotnull("OrderID")), {"ProductID": subcategories_df}
    )
    baskets_df = joined_df.groupBy("OrderID").agg(
        F.collect_set("SubCategory").alias("items")
    )
    baskets_df = materialize(baskets_df.select("items"), "subcategory-baskets")
    basket_count = baskets_df.count()
    min_count = max(math.ceil(min_support * basket_count), min_baskets)
    if min_count > basket_count:
        itemsets_df = baskets_df.withColumn("freq", F.lit(0).cast("bigint")).limit(0)
    else:
        # FP-growth uses ceil(minSupport * count); subtracting 0.5 makes that exactly min_count.
        itemsets_df = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets_df)
            .freqItemsets
        )
    return itemsets_df.select(
        F.array_sort("items").alias("SubCategories"),
        F.size("items").alias("SetSize"),
        F.col("freq").alias("Baskets"),
        safe_divide(F.col("freq"), F.lit(basket_count)).alias("Support"),
    )


def _index_products(items_df: DataFrame) -> DataFrame:
    """Compute each product's counts and surrogate key, using int keys if they fit for faster joins."""
    products_df = items_df.groupBy("ProductID").agg(
        F.count("*").alias("Orders"),
        F.count_if(F.col("Size") > 1).alias("SharedOrders"),
        F.count_if(F.col("Size") > BULK_BASKET_THRESHOLD).alias("BulkOrders"),
        F.sum(F.col("Size") - 1).alias("Companions"),
    )
    products_df = with_row_numbers(products_df, [F.asc("ProductID")], "Product")
    product_key = F.col("Product") * (_BULK_COUNT_CAP + 1) + F.least(
        "BulkOrders", F.lit(_BULK_COUNT_CAP)
    )
    fits_int = (products_df.count() + 1) * (_BULK_COUNT_CAP + 1) <= 2**31
    return products_df.withColumn(
        "Product", product_key.cast("int" if fits_int else "bigint")
    )


def _max_shared_bulk_baskets() -> Column:
    """Return the most bulk baskets ``A`` and ``B`` can share; ``_BULK_COUNT_CAP`` means unbounded."""
    return F.least(
        F.col("A") % (_BULK_COUNT_CAP + 1), F.col("B") % (_BULK_COUNT_CAP + 1)
    )
