"""Distinct counts, quantiles and heavy hitters using Spark's built-in DataSketches functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide, rounded
from tillbook.operators.joins import join_lookups
from tillbook.operators.pairs import generate_pairs
from tillbook.storage.workspace import materialize

# A theta sketch retains the 2^14 smallest hashes. It is exact up to that cardinality and has a 0.8%
# relative standard error above it. Unlike HyperLogLog, its estimate does not depend on row order.
THETA_LOG_SIZE = 14

# A KLL sketch of this size has a rank error of about 0.1 percentage points.
KLL_SIZE = 3000

# A frequent-items sketch with this capacity has an error of at most 0.03% of the total row count.
MAX_TRACKED_KEYS = 10_000

_QUANTILES_PER_SKETCH = 1000
_TASKS_PER_MERGE = 512


def build_sketches_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sketch_agg: Column,
    merge_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the exact row count (``Lines``) and one merged ``Sketch`` per key.

    Each input task builds a partial sketch per key. These are merged by a two-level tree
    aggregation to limit the fan-in of any single task.
    """
    merge_bucket = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    return (
        df.withColumn("_lot", merge_bucket)
        .groupBy(*keys, "_lot")
        .agg(F.count("*").alias("Lines"), sketch_agg.alias("Sketch"))
        .groupBy(*keys)
        .agg(F.sum("Lines").alias("Lines"), merge_fn(F.col("Sketch")).alias("Sketch"))
    )


def customer_sketches(lines_df: DataFrame, key: str) -> DataFrame:
    """Return the exact row count (``Lines``) and a theta ``Sketch`` of customer IDs per key."""
    # Theta sketches ignore empty strings, which are valid IDs here, so add a prefix.
    prefixed_id = F.concat(F.lit("#"), "CustomerID")
    return build_sketches_by_key(
        lines_df,
        [key],
        F.theta_sketch_agg(prefixed_id, THETA_LOG_SIZE),
        _union_sketches,
    )


def monthly_customers(lines_df: DataFrame) -> DataFrame:
    """Build a customer sketch of at most 128 KB per ``Month``, for rollup to longer periods."""
    with_month_df = lines_df.dropna(subset="CustomerID").withColumn(
        "Month", F.trunc("OrderDate", "month")
    )
    return customer_sketches(with_month_df, "Month").where(F.isnotnull("Month"))


def estimate_active_customers(monthly_sketches_df: DataFrame) -> DataFrame:
    """Roll up sketches into ``Lines`` and estimated ``Customers`` by month, by year and overall."""
    month = F.col("Month").cast("string")
    periods = F.array(month.substr(1, 7), month.substr(1, 4), F.lit("all"))
    return (
        monthly_sketches_df.withColumn("Period", F.explode(periods))
        .groupBy("Period")
        .agg(
            F.sum("Lines").alias("Lines"),
            F.theta_sketch_estimate(_union_sketches(F.col("Sketch"))).alias(
                "Customers"
            ),
        )
    )


def estimate_customer_overlap(enriched_df: DataFrame, group_col: str) -> DataFrame:
    """Estimate the customer intersection and union sizes for each pair of ``group_col`` values.

    Only the per-group sketches are joined pairwise, never individual order lines or customers.
    """
    sketches_df = customer_sketches(
        enriched_df.where(F.isnotnull(group_col)), group_col
    )
    sketches_df = materialize(
        sketches_df.select(group_col, "Sketch"), "customer-sketches"
    )
    groups_df = sketches_df.select(F.lit(group_col).alias("Axis"), group_col)
    pairs_df = join_lookups(
        generate_pairs(groups_df, "Axis", group_col, F.lit(sketches_df.count())),
        {"A": sketches_df.toDF("A", "OfA"), "B": sketches_df.toDF("B", "OfB")},
    )
    union_size = F.theta_sketch_estimate(F.theta_union("OfA", "OfB", THETA_LOG_SIZE))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("OfA", "OfB"))
    return pairs_df.select(
        F.col("A").alias(f"{group_col}A"),
        F.col("B").alias(f"{group_col}B"),
        F.least(intersection_size, union_size).alias("SharedCustomers"),
        union_size.alias("EitherCustomers"),
    )


def estimate_profit_percentiles(
    enriched_df: DataFrame, key: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``Lines`` count and an observed ``Profit`` near each ``Percentile`` per key.

    ``enriched_df`` holds order lines with their multiplicity in ``Copies``. Each sketch is queried
    at evenly spaced ranks, and the percentiles are computed over the resulting quantiles, weighted
    by the number of order lines each sketch represents.
    """
    ranks_sql = ", ".join(
        f"{(i + 0.5) / _QUANTILES_PER_SKETCH}D" for i in range(_QUANTILES_PER_SKETCH)
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "Sketch", F.expr(f"array({ranks_sql})")
    )
    window = Window.partitionBy(key)
    cumulative_weight = F.sum("Lines").over(window.orderBy("Profit"))
    total_weight = F.sum("Lines").over(window)
    return (
        _build_profit_sketches(enriched_df, key)
        .select(key, "Lines", F.explode(quantiles).alias("Profit"))
        .withColumns(
            {
                "Reached": 100 * safe_divide(cumulative_weight, total_weight),
                "InAll": total_weight,
            }
        )
        .withColumn("Percentile", F.explode(F.lit(list(percentiles))))
        .where(F.col("Reached") >= F.col("Percentile"))
        .groupBy(key, "Percentile")
        .agg(
            F.expr(f"max(InAll) div {_QUANTILES_PER_SKETCH}").alias("Lines"),
            F.min("Profit").alias("Profit"),
        )
        # Rounding is monotonic, so rounding the results is equivalent to rounding every input row.
        .withColumn("Profit", rounded("Profit"))
    )


def find_heavy_hitters(ids_df: DataFrame, min_share: float) -> DataFrame:
    """Find each non-null ``Id`` estimated to be on at least ``min_share`` of rows per ``Side``."""
    max_tracked = F.lit(MAX_TRACKED_KEYS)
    sketches_df = build_sketches_by_key(
        ids_df,
        ["Side"],
        F.call_function("approx_top_k_accumulate", F.col("Id"), max_tracked),
        lambda sketch: F.call_function("approx_top_k_combine", sketch, max_tracked),
    )
    # At most 1 / min_share keys can qualify. Double that to allow for overestimates and null.
    k = F.lit(int(2 / min_share))
    top_k = F.call_function("approx_top_k_estimate", F.col("Sketch"), k)
    return (
        sketches_df.withColumnRenamed("Lines", "TotalLines")
        .select("Side", F.inline(top_k).alias("Id", "Lines"), "TotalLines")
        .where(F.isnotnull("Id") & (F.col("Lines") >= F.col("TotalLines") * min_share))
    )


def _build_profit_sketches(enriched_df: DataFrame, key: str) -> DataFrame:
    """Build one or more KLL profit sketches per key, each with its weighted count in ``Lines``.

    KLL sketches do not accept weights, so a separate one is built for each ``Copies`` value.
    """
    sketches_df = build_sketches_by_key(
        enriched_df.where(F.isnotnull("Profit")),
        [key, "Copies"],
        F.kll_sketch_agg_double("Profit", KLL_SIZE),
        lambda sketch: F.kll_merge_agg_double(sketch, KLL_SIZE),
    )
    return sketches_df.withColumn("Lines", F.col("Lines") * F.col("Copies"))


def _union_sketches(sketch: Column) -> Column:
    return F.theta_union_agg(sketch, THETA_LOG_SIZE)
