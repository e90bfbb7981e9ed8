"""Ingestion jobs for a folder of source tables and file archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.catalog import register_view
from tillbook.functions.parsing import parse_decimal
from tillbook.schemas import CUSTOMER_HEADERS, PRODUCT_HEADERS, with_reporting_names
from tillbook.sources import raw_tables
from tillbook.sources.customers_xlsx import build_customer_table, load_customers
from tillbook.sources.delivered import SourceCatalog, conform_orders
from tillbook.sources.products_csv import load_products, build_product_table
from tillbook.sources.sheets import get_cell, infer_column_types


def raw_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three sources and return each file's load status and record count.

    Registers ``raw_orders``, ``raw_customers`` and ``raw_products``. The ``Records`` of each
    ``Source`` sum to its table's row count, so every row can be traced to a source file.
    """
    load_results = raw_tables.register_files(
        spark, *SourceCatalog(spark, data_dir).archives()
    )
    return raw_tables.build_file_load_report(load_results).drop("Reason")


def refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected file and the reason, so it can be sent back to its provider."""
    load_results = raw_tables.register_files(
        spark, *SourceCatalog(spark, data_dir).archives()
    )
    rejected_df = raw_tables.build_file_load_report(load_results).where(
        ~F.col("Loaded")
    )
    return rejected_df.select("Source", "FileName", "Reason")


def raw_orders_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, cleaned records of all valid order files.

    Registers ``raw_orders``. Missing fields and invalid dates become null, extra fields are
    ignored, and duplicates are kept. A file with any unparseable number or price is rejected.
    """
    load_result = raw_tables.register_order_files(
        spark, SourceCatalog(spark, data_dir).archives().orders
    )
    return with_reporting_names(load_result.records())


def raw_customers_from_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all valid customer workbooks, as strings.

    Registers ``raw_customers``. Only the first sheet is read, and its first row is the header.
    Empty cells become null, empty rows are skipped, and whole numbers are formatted as integers.
    """
    load_result = raw_tables.register_customer_files(
        spark, SourceCatalog(spark, data_dir).archives().customers
    )
    columns = [
        get_cell(header).alias(header)
        for header in (*CUSTOMER_HEADERS.values(), "Postal Code")
    ]
    return with_reporting_names(load_result.records().select("FileName", *columns))


def raw_products_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all valid product files, with the list price parsed as a number.

    Registers ``raw_products``, which has a column for every header found in any file. Empty or
    missing fields become null and extra fields are ignored.
    """
    load_result = raw_tables.register_product_files(
        spark, SourceCatalog(spark, data_dir).archives().products
    )
    columns = [
        get_cell(header).alias(header)
        for header in (*PRODUCT_HEADERS.values(), "List Price")
    ]
    products_df = with_reporting_names(
        load_result.records().select("FileName", *columns)
    )
    return products_df.withColumn("ListPrice", parse_decimal("ListPrice"))


def raw_orders_cleaned(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Conform source order lines to the order schema, flagging or failing on unparseable prices.

    Registers ``raw_orders``. Dates are parsed day first and become null if invalid. An unparseable
    price becomes null and sets ``BadPrice``; with ``strict`` it raises ``ValueError`` instead.
    """
    orders_df = conform_orders(
        SourceCatalog(spark, data_dir).read("order_lines"), strict=strict
    )
    orders_df = orders_df.drop("received_at")
    register_view(orders_df, "raw_orders")
    return with_reporting_names(orders_df)


def product_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the product files from all of its values.

    ``InferredType`` is the first of int, bigint, double, boolean and string that fits every
    non-empty field of every valid file, so an outlier in the last file cannot break a typed load.
    """
    return infer_column_types(
        load_products(spark, SourceCatalog(spark, data_dir).archives().products)
    )


def typed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product files into one table, casting each column to its inferred type.

    The types match ``product_csv_type_inference``. IDs that are all digits become numbers.
    """
    load_result = load_products(
        spark, SourceCatalog(spark, data_dir).archives().products
    )
    return build_product_table(load_result, infer_types=True)


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the customer workbooks from all of its cells.

    Inference uses each cell's stored type, so digits in a text cell count as text. A column whose
    values have no common type, such as mixed postal codes, falls back to string.
    """
    return infer_column_types(
        load_customers(spark, SourceCatalog(spark, data_dir).archives().customers)
    )


def workbook_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer workbooks into one table, casting each column to its inferred type.

    The types match ``workbook_column_types``, so no value is lost in the conversion.
    """
    load_result = load_customers(
        spark, SourceCatalog(spark, data_dir).archives().customers
    )
    return build_customer_table(load_result, infer_types=True)
