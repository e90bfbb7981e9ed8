"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.ordering import replicate_rows
from tillbook.storage.workspace import materialize

_BIN_BITS = 16


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], downsample_factor: int, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` rows per stratum of size n and add their ``Weight``.

    Each row is hashed on its content and duplicate index, and the lowest hashes are selected. To
    avoid sorting a whole stratum, a 65,536-bin histogram of the hashes locates the bin where the
    sample size is reached. Only rows up to and including that bin are ranked, within each bin.
    """
    row_counts = materialize(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), "copies"
    )
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.isnull(name))
    ]
    row_hash = F.xxhash64(F.lit(seed), *hash_inputs, "_copy")
    hashed_df = replicate_rows(row_counts, F.col("_copies"), "_copy").withColumns(
        {
            "_stratum": F.struct(*strata_cols),
            "_ticket": row_hash,
            "_bin": F.shiftright(row_hash, 64 - _BIN_BITS),
        }
    )
    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = F.ceil(stratum_size / downsample_factor)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bin")) - F.col(
        "count"
    )
    selected_bins = (
        hashed_df.groupBy("_stratum", "_bin")
        .count()
        .withColumns(
            {
                "_open": sample_size - preceding_count,
                "Weight": stratum_size / sample_size,
            }
        )
        .where(F.col("_open") > 0)
    )
    rank_in_bin = F.row_number().over(
        Window.partitionBy("_stratum", "_bin").orderBy("_ticket")
    )
    return (
        hashed_df.join(selected_bins, ["_stratum", "_bin"])
        .withColumn("_place", rank_in_bin)
        .where(F.col("_place") <= F.col("_open"))
        .select(*df.columns, "Weight")
    )
