"""Load the three sources into the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.catalog import register_view
from tillbook.operators.joins import with_file_position
from tillbook.schemas import REQUIRED_CUSTOMER_HEADERS, REQUIRED_PRODUCT_HEADERS
from tillbook.session import fits_broadcast, run_concurrently
from tillbook.sources.customers_xlsx import load_customers
from tillbook.sources.delivered import SourceCatalog
from tillbook.sources.load import LoadResult
from tillbook.sources.orders_json import load_orders
from tillbook.sources.products_csv import load_products
from tillbook.sources.sheets import build_table


def register_order_files(spark: SparkSession, location: str) -> LoadResult:
    """Load JSON order files as ``raw_orders`` and list rejected files in ``refused_orders``."""
    load_result = load_orders(spark, location)
    return _register_load(load_result, load_result.records(), "orders")


def register_customer_files(
    spark: SparkSession, location: str, *, infer_types: bool = False
) -> LoadResult:
    """Load XLSX workbooks as ``raw_customers`` and list rejected files in ``refused_customers``."""
    load_result = load_customers(spark, location)
    df = build_table(
        load_result,
        REQUIRED_CUSTOMER_HEADERS,
        infer_types=infer_types,
        leading_as_text=True,
    )
    return _register_load(load_result, df, "customers")


def register_product_files(
    spark: SparkSession, location: str, *, infer_types: bool = False
) -> LoadResult:
    """Load CSV files as ``raw_products`` and list rejected files in ``refused_products``."""
    load_result = load_products(spark, location)
    df = build_table(
        load_result,
        REQUIRED_PRODUCT_HEADERS,
        infer_types=infer_types,
        leading_as_text=True,
    )
    return _register_load(load_result, df, "products")


def register_files(
    spark: SparkSession,
    orders_path: str,
    customers_path: str,
    products_path: str,
    *,
    infer_types: bool = False,
) -> dict[str, LoadResult]:
    """Load the three sources concurrently and register them as the raw tables.

    Required columns remain strings even with ``infer_types``, so inference does not affect reports.
    """
    loaders = {
        "orders": lambda: register_order_files(spark, orders_path),
        "customers": lambda: register_customer_files(
            spark, customers_path, infer_types=infer_types
        ),
        "products": lambda: register_product_files(
            spark, products_path, infer_types=infer_types
        ),
    }
    return dict(
        zip(loaders, run_concurrently(spark, lambda loader: loader(), loaders.values()))
    )


def build_file_load_report(load_results: dict[str, LoadResult]) -> DataFrame:
    """Return each file's ``Source``, ``FileName``, ``Loaded``, ``Records`` and any ``Reason``."""
    reports = (
        load_results[name].files().select(F.lit(name).alias("Source"), "*")
        for name in load_results
    )
    return reduce(DataFrame.unionByName, reports)


def register_source_tables(catalog: SourceCatalog) -> DataFrame:
    """Register the catalog's source tables as the raw tables.

    Returns the orders, adding file positions for join salting if a lookup is too big to broadcast.
    """
    orders_df = catalog.raw_orders()
    lookups = (catalog.raw_customers(), catalog.raw_products())
    for df, name in zip(
        (orders_df, *lookups), ("raw_orders", "raw_customers", "raw_products")
    ):
        register_view(df, name)
    return (
        orders_df
        if all(map(fits_broadcast, lookups))
        else with_file_position(orders_df)
    )


def _register_load(load_result: LoadResult, df: DataFrame, source: str) -> LoadResult:
    register_view(df.drop("FileName"), f"raw_{source}")
    register_view(load_result.refused, f"refused_{source}")
    return load_result
