"""Check order deliveries for missing rows, duplicate files and inconsistent order headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.joins import join_lookups
from tillbook.operators.ordering import find_sequence_gaps
from tillbook.sources.files import read_texts
from tillbook.sources.load import validate_files
from tillbook.sources.orders_json import JSON_LINES_SUFFIX, parse_orders
from tillbook.storage.workspace import materialize

# Fields that should be constant within an order, mapped to their distinct-count column names.
_HEADER_FIELDS = {
    "CustomerID": "Customers",
    "OrderDate": "OrderDates",
    "ShipMode": "ShipModes",
}


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Find orders whose lines conflict on customer, date or ship mode; null counts as a value.

    Conflicts are rare, so distinct counts are computed only for orders with multiple headers.
    """
    headers = (
        lines.where(F.isnotnull("OrderID")).groupBy("OrderID", *_HEADER_FIELDS).count()
    )
    headers = materialize(headers, "order-headers")
    conflicting_ids = (
        headers.groupBy("OrderID").count().where(F.col("count") > 1).select("OrderID")
    )
    distinct_counts = (
        F.count_distinct(F.struct(field)).alias(name)
        for field, name in _HEADER_FIELDS.items()
    )
    return (
        join_lookups(
            headers,
            {"OrderID": materialize(conflicting_ids, "disputed-orders")},
            "left_semi",
        )
        .groupBy("OrderID")
        .agg(F.sum("count").alias("Lines"), *distinct_counts)
    )


def find_missing_row_ids(lines: DataFrame) -> DataFrame:
    """Find gaps in the source ``RowID`` sequence, with the size of each gap in ``Missing``."""
    gaps = find_sequence_gaps(lines, "RowID")
    return gaps.withColumn("Missing", F.col("LastMissing") - F.col("FirstMissing") + 1)


def resent_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """Find duplicate order files resent under a new name, which a load would double-count.

    Each row includes the original's ``FirstFileName`` and the ``Records`` and ``Profit`` that the
    duplicate adds. Files are compared by SHA-256 digest, and only duplicates are parsed.
    """
    files = spark.read.parquet(archive_path).select(
        F.col("file_name").alias("FileName"),
        F.sha2("file_text", 256).alias("Digest"),
        "received_at",
    )
    files = materialize(files, "digests")
    first_file_name = F.min_by("FileName", F.struct("received_at", "FileName")).alias(
        "FirstFileName"
    )
    duplicates = (
        join_lookups(files, {"Digest": files.groupBy("Digest").agg(first_file_name)})
        .where(F.col("FileName") != F.col("FirstFileName"))
        .select("FileName", "FirstFileName")
    )
    duplicates = materialize(duplicates, "resent-files")
    file_contents = read_texts(spark, archive_path, JSON_LINES_SUFFIX)
    file_contents = join_lookups(file_contents, {"FileName": duplicates}, "left_semi")
    records = validate_files(parse_orders(file_contents)).records()
    file_totals = records.groupBy("FileName").agg(
        F.count("*").alias("Records"), total("Profit").alias("Profit")
    )
    return duplicates.join(file_totals, "FileName")
