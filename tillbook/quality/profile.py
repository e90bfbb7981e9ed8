"""Profile string columns before using them as keys or labels."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import lower_trim
from tillbook.operators.joins import join_lookups
from tillbook.storage.workspace import materialize


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, empty, space-padded and distinct counts and max length per string column.

    Each table is scanned once to compute value counts, from which all metrics are derived.
    """
    counts = _all_value_counts(tables)
    value = F.col("Value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("Rows")).otherwise(0))

    return counts.groupBy("TableName", "ColumnName").agg(
        F.sum("Rows").alias("RowCount"),
        count_rows_where(value.isNull()).alias("NullValues"),
        count_rows_where(value == "").alias("EmptyValues"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "PaddedValues"
        ),
        F.count(value).alias("DistinctValues"),
        F.max(F.length(value)).alias("MaxLength"),
    )


def find_spelling_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find values in each string column that are case or padding variants of a more frequent one.

    Each variant includes its count (``Rows``), the most frequent spelling (``UsualValue``) and that
    spelling's count (``UsualRows``). Ties go to the lexicographically first spelling.
    """
    group_key = F.to_json(F.array("TableName", "ColumnName", lower_trim("Value")))
    counts = (
        _all_value_counts(tables).dropna(subset="Value").withColumn("Label", group_key)
    )
    counts = materialize(counts, "spellings")
    most_frequent = counts.groupBy("Label").agg(
        F.min_by("Value", F.struct(-F.col("Rows"), "Value")).alias("UsualValue"),
        F.max("Rows").alias("UsualRows"),
    )
    return (
        join_lookups(counts, {"Label": most_frequent})
        .where(F.col("Value") != F.col("UsualValue"))
        .select("TableName", "ColumnName", "Value", "Rows", "UsualValue", "UsualRows")
    )


def _all_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, (_value_counts(*item) for item in tables.items()))


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [
        column for column, data_type in df.dtypes if data_type == "string"
    ]
    counts = (
        df.unpivot([], string_columns, "ColumnName", "Value")
        .groupBy("ColumnName", "Value")
        .agg(F.count("*").alias("Rows"))
    )
    # Add a zero count per column so it still appears in the profile when the table is empty.
    zero_counts = df.sparkSession.createDataFrame(
        pa.table({"ColumnName": string_columns, "Rows": [0] * len(string_columns)})
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True).withColumn(
        "TableName", F.lit(table_name)
    )
