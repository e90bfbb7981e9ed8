"""Spark catalog helpers for managing views and tables and running SQL queries."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double


class InvalidQuery(ValueError):
    """Raised when a statement is not a query or references a missing table or column."""


def register_view(df: DataFrame | None, name: str) -> None:
    """Create or replace the temporary view ``name`` from ``df`` and verify that it exists.

    Decimal columns are cast to double. ``None`` represents a missing optional table and is skipped.
    """
    if df is None:
        return
    cast_decimals_to_double(df).createOrReplaceTempView(name)
    if not is_registered(df.sparkSession, name):
        raise RuntimeError(f"{name} is not in the catalog after registering it")


def is_registered(spark: SparkSession, name: str) -> bool:
    """Return whether a temporary view with this name exists. Persistent tables are ignored."""
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary


def drop(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop the named temporary views if they exist. Persistent data is never affected."""
    for name in names:
        spark.catalog.dropTempView(name)


def drop_stored(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop the named temporary views, persistent views and external tables from the catalog.

    No files are deleted. Raises ``ValueError`` for a managed table, because dropping it would
    delete its files.
    """
    for name in names:
        spark.catalog.dropTempView(name)
        if not spark.catalog.tableExists(name):
            continue
        object_type = {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
            spark.catalog.getTable(name).tableType
        )
        if object_type is None:
            raise ValueError(
                f"{name} is a managed table; dropping it is left to its owner"
            )
        spark.sql(f"DROP {object_type} IDENTIFIER(:name)", {"name": name})


def get_query_error(
    spark: SparkSession, statement: str, args: dict | None = None
) -> str | None:
    """Validate ``statement`` as a query without executing it; return the error message or None."""
    try:
        # spark.sql executes commands eagerly, whereas DESCRIBE QUERY accepts only queries.
        spark.sql(f"DESCRIBE QUERY {statement}", args)
    except AnalysisException as error:
        return str(error).strip().splitlines()[0]
    return None


def run_query(
    spark: SparkSession, statement: str, args: dict | None = None
) -> DataFrame:
    """Validate that a user-supplied statement is a resolvable query and return its result.

    ``args`` binds its ``:name`` parameters. Raises ``InvalidQuery`` if validation fails.
    """
    if error := get_query_error(spark, statement, args):
        raise InvalidQuery(error)
    return spark.sql(statement, args)
