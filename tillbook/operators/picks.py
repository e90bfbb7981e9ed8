"""Deduplicate to one row per key.

These functions use aggregations instead of ranking windows to benefit from map-side partial
aggregation: even a key with a billion rows shuffles only one row per task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import Salt, hot_keys
from tillbook.session import estimate_num_partitions

_ROWS_PER_TASK = 500_000


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the maximum row by ``order_cols`` for each key, with any ``agg_exprs`` appended.

    Ties are broken by the remaining columns from left to right, with nulls sorting lowest, so the
    result does not depend on input order.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_row"), *agg_exprs
    )
    columns = [
        name if name in keys else F.col("_row")[name].alias(name) for name in df.columns
    ]
    return max_rows.select(*columns, *max_rows.columns[len(keys) + 1 :])


def max_row_per_key_chunked(
    df: DataFrame, key: str, order_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Apply ``max_row_per_key`` to a large table whose keys are mostly unique.

    Partial aggregation sorts all of a task's rows but barely reduces the shuffle for such data.
    The rows are therefore counted eagerly and split into fixed-size partitions before sorting.
    Hot keys are salted across several partitions, and only their partial results are reshuffled.
    """
    num_partitions = max(
        math.ceil(df.count() / _ROWS_PER_TASK), estimate_num_partitions(df)
    )
    salt = Salt(key, hot_keys(df, key, partitions=num_partitions)[key])
    if not salt.hot:
        return max_row_per_key(
            df.repartition(num_partitions, key), [key], order_cols, *agg_exprs
        )
    non_null_hot_keys = [value for value in salt.hot if value is not None]
    is_hot = F.when(F.isnull(key), None in salt.hot).otherwise(
        F.col(key).isin(non_null_hot_keys)
    )
    regular_df = df.where(~is_hot).repartition(num_partitions, key)
    salted_df = salt.spread(df.where(is_hot), *order_cols).repartition(
        num_partitions, key, salt.name
    )
    return max_row_per_key(regular_df, [key], order_cols, *agg_exprs).union(
        max_row_per_key(salted_df.drop(salt.name), [key], order_cols, *agg_exprs)
    )


def first_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the first row for each non-null key, ordered by the other columns with nulls last."""
    other_cols = [name for name in df.columns if name != key]
    sort_exprs = [
        expr
        for name in other_cols
        for expr in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    return (
        df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.min(F.struct(*sort_exprs)).alias("_row"))
        .select(key, *(F.col("_row")[name].alias(name) for name in other_cols))
    )
