"""Join key checks between order lines and the customer and product dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import line_totals, zero_if_null
from tillbook.functions.text import lower_trim
from tillbook.operators.joins import join_lookups
from tillbook.operators.picks import first_row_per_key
from tillbook.plans.stages import aggregate_profit, with_year


def unpivot_join_keys(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each line into one row per ``Side`` ('customer', 'product'), with its key in ``Id``."""
    renamed = lines.withColumnsRenamed(
        {"CustomerID": "customer", "ProductID": "product"}
    )
    return renamed.unpivot(list(columns), ["customer", "product"], "Side", "Id")


def find_unmatched_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return unmatched join keys, with the ``Lines`` and ``Profit`` that enrichment drops.

    ``NearMatch`` suggests a fix: a dimension key that differs only in case or surrounding spaces.
    """
    dim_keys = _dimension_rows(customers, products).select("Side", "Id")
    near_matches = dim_keys.groupBy("Side", lower_trim("Id").alias("Folded")).agg(
        F.min("Id").alias("NearMatch")
    )
    return (
        unpivot_join_keys(lines, "Profit")
        .groupBy("Side", "Id")
        .agg(*line_totals())
        .join(dim_keys.distinct(), ["Side", "Id"], "left_anti")
        .withColumn("Folded", lower_trim("Id"))
        .join(near_matches, ["Side", "Folded"], "left")
        .select("Side", "Id", "Lines", "Profit", "NearMatch")
    )


def find_duplicate_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return duplicate dimension keys and the ``ExtraLines`` each adds through join fan-out."""
    duplicates = (
        _dimension_rows(customers, products)
        .groupBy("Side", "Id")
        .agg(
            F.count("*").alias("Copies"), F.count_distinct("Details").alias("Variants")
        )
        .where(F.col("Copies") > 1)
    )
    line_counts = (
        unpivot_join_keys(lines).groupBy("Side", "Id").agg(F.count("*").alias("Lines"))
    )
    return (
        duplicates.join(line_counts, ["Side", "Id"], "left")
        .fillna({"Lines": 0})
        .withColumn("ExtraLines", F.col("Lines") * (F.col("Copies") - 1))
    )


def build_profit_reconciliation(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile line counts and profit per year: source - dropped + extra = reported.

    The totals are derived from dimension row counts per key, without running enrichment, so they
    provide an independent check on the reports.
    """
    key_counts = {
        "CustomerID": customers.groupBy("CustomerID").agg(
            F.count("*").alias("CustomerRows")
        ),
        "ProductID": products.groupBy("ProductID").agg(
            F.count("*").alias("ProductRows")
        ),
    }
    joined = join_lookups(with_year(lines), key_counts, "left")
    fanout = F.coalesce(F.col("CustomerRows") * F.col("ProductRows"), F.lit(0)).alias(
        "Times"
    )
    totals = joined.groupBy("Year", fanout).agg(*line_totals())
    weights = {
        "Source": F.lit(1),
        "Dropped": (F.col("Times") == 0).cast("int"),
        "Extra": F.greatest(F.col("Times") - 1, F.lit(0)),
        "Reported": F.col("Times"),
    }
    return totals.groupBy("Year").agg(
        *(
            F.sum(F.col("Lines") * weight).alias(f"{prefix}Lines")
            for prefix, weight in weights.items()
        ),
        *(
            zero_if_null(F.sum(F.col("Profit") * weight)).alias(f"{prefix}Profit")
            for prefix, weight in weights.items()
        ),
    )


def validate_against_report(
    reconciliation: DataFrame, yearly_report: DataFrame
) -> DataFrame:
    """Return the reconciliation with a lazy assertion that each year's profit matches the report."""
    report = yearly_report.select(F.col("Year").alias("ReportYear"), "Profit").fillna(
        {"Profit": 0}
    )
    joined = reconciliation.join(
        report, F.col("Year").eqNullSafe(F.col("ReportYear")), "full"
    )
    assertion = F.assert_true(
        F.col("ReportedProfit").cast("double").eqNullSafe(F.col("Profit")),
        F.format_string(
            "the report for %s does not reconcile", F.coalesce("Year", "ReportYear")
        ),
    )
    return joined.where(assertion.isNull()).select(*reconciliation.columns)


def aggregate_profit_lossless(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate profit and ``Lines``, counting every order line exactly once.

    Duplicate keys use the lexicographically first name or labels; unmatched keys get nulls.
    """
    names = first_row_per_key(
        customers.select("CustomerID", "CustomerName"), "CustomerID"
    )
    labels = first_row_per_key(
        products.select("ProductID", "Category", "SubCategory"), "ProductID"
    )
    return aggregate_profit(
        join_lookups(lines, {"CustomerID": names, "ProductID": labels}, "left")
    )


def _dimension_rows(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Union both dimensions as ``Side``, non-null ``Id`` and a ``Details`` array of attributes."""

    def to_common_schema(side: str, df: DataFrame, key: str) -> DataFrame:
        details = F.array(*df.drop(key).columns)
        return df.select(F.lit(side), key, details).toDF("Side", "Id", "Details")

    combined = to_common_schema("customer", customers, "CustomerID").union(
        to_common_schema("product", products, "ProductID")
    )
    return combined.where(F.isnotnull("Id"))
