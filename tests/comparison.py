"""Helpers for comparing a query's result with its reference SQL, run in DuckDB."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import SOURCE_SCHEMAS
from tillbook.specs import get_spec_sql, with_shared_ctes

# Ratios and fitted values depend on the order of floating-point operations, so they are compared
# with a tolerance. Monetary amounts never depend on that order.
INEXACT_COLUMNS = {
    "BreakEvenDiscount",
    "CumulativeShare",
    "Growth",
    "Intercept",
    "Lift",
    "Margin",
    "MeanDays",
    "PriceTotal",
    "Revenue",
    "Score",
    "Slope",
}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SOURCE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        return conn.sql(statement).to_arrow_table()


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a statement that may reference the shared CTEs and return its rows as tuples."""
    return as_tuples(run_sql(with_shared_ctes(statement), data_dir))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(rows: Iterable[tuple] | DataFrame) -> list[tuple]:
    """Return rows as sorted tuples, nulls first, for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def assert_same_rows(result_df: DataFrame, expected: pa.Table) -> None:
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_list(
            actual_field.type
        ), actual_field.name
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(as_tuples(actual)), sorted_rows(as_tuples(expected))
    ):
        for name, value, expected_value in zip(
            actual.column_names, actual_row, expected_row
        ):
            if name in INEXACT_COLUMNS and None not in (value, expected_value):
                assert math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert value == expected_value, (name, actual_row, expected_row)


def assert_matches_sql(
    query: Callable, spark: SparkSession, data_dir: str, **options
) -> None:
    assert_same_rows(
        query(spark, data_dir, **options), run_sql(get_spec_sql(query), data_dir)
    )
