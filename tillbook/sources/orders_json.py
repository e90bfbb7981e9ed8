"""Read order files: a JSON array of records, or one record per line if named ``*.jsonl``.

Only JSON Lines is splittable across tasks, so it is the preferred format for large inputs.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.parsing import day_first_date, price
from tillbook.schemas import ORDER_HEADERS
from tillbook.sources.files import list_folder, read_texts, list_readable_files
from tillbook.sources.load import LoadResult, validate_files, unread_files

JSON_LINES_SUFFIX = ".jsonl"

# Price is a variant because JSON numbers and strings follow different parsing rules.
_RECORD_SCHEMA = (
    "struct<`Row ID`: bigint, `Order ID`: string, `Order Date`: string, `Ship Date`: string, "
    "`Ship Mode`: string, `Customer ID`: string, `Product ID`: string, Quantity: int, "
    "Price: variant, Discount: double, Profit: double>"
)
_DOCUMENT_SCHEMA = (
    f"values array<array<{_RECORD_SCHEMA}>>, complete boolean, corrupt string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def load_orders(spark: SparkSession, location: str) -> LoadResult:
    """Read order files into the raw order schema, with prices and dates cleaned."""
    parsed_df = parse_orders(read_texts(spark, location, JSON_LINES_SUFFIX))
    return validate_files(parsed_df, location, may_be_empty=_is_json_lines())


def find_skipped_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``FileName`` and ``Reason`` of invalid files that a streaming read skips."""
    # List the folder first, so a file arriving between the two listings is not reported as skipped.
    unread_df = unread_files(
        list_folder(spark, folder), list_readable_files(spark, folder), _is_json_lines()
    )
    return unread_df.dropna().withColumnRenamed("Problem", "Reason")


def parse_orders(text_df: DataFrame) -> DataFrame:
    """Parse order file contents, batch or streaming, into rows for ``validate_files``."""
    documents_df = text_df.select("FileName", _parse_document().alias("Document"))
    records_df = documents_df.withColumn("Problem", _document_error()).select(
        "FileName", "Problem", F.explode_outer(_records()).alias("Record")
    )
    price_type = F.col("PriceKind")
    is_numeric = price_type.isin("BIGINT", "DOUBLE") | price_type.startswith("DECIMAL")
    amount = F.when(price_type == "STRING", price("string(Record.Price)")).when(
        is_numeric, F.col("Record.Price").cast("double")
    )
    with_price_type_df = records_df.withColumn(
        "PriceKind", F.schema_of_variant("Record.Price")
    )
    price_error = F.when(
        (price_type != "VOID") & F.isnull("Amount"), "a Price is unreadable"
    )
    max_abs_value = F.greatest(
        F.abs("Amount"), F.abs("Record.Discount"), F.abs("Record.Profit")
    )
    overflow_error = F.when(
        max_abs_value == math.inf, "a number is too large for a double"
    )
    fields = {name: F.col(f"Record.`{name}`") for name in ORDER_HEADERS.values()} | {
        "Order Date": day_first_date("Record.`Order Date`"),
        "Ship Date": day_first_date("Record.`Ship Date`"),
        "Price": F.col("Amount"),
    }
    return with_price_type_df.withColumn("Amount", amount).select(
        "FileName",
        F.coalesce("Problem", price_error, overflow_error).alias("Problem"),
        F.isnotnull("Record").alias("IsRecord"),
        *(value.alias(name) for name, value in fields.items()),
    )


def _is_json_lines() -> Column:
    return F.col("FileName").endswith(JSON_LINES_SUFFIX)


def _parse_document() -> Column:
    # from_json stops after the first value and ignores trailing content. Wrap the input in an array
    # followed by a sentinel field, so trailing content shows up as a second value or a parse error.
    records = F.when(
        _is_json_lines(), F.concat(F.lit("["), "Text", F.lit("]"))
    ).otherwise(F.col("Text"))
    wrapped = F.concat(F.lit('{"values":['), records, F.lit('],"complete":true}'))
    return F.from_json(wrapped, _DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS)


def _records() -> Column:
    return F.get("Document.values", 0)


def _document_error() -> Column:
    records = _records()
    is_invalid = F.isnull("Document.complete") | (F.size("Document.values") > 1)
    return (
        F.when(is_invalid, "the JSON is invalid or cut off")
        .when(
            records.isNull() | F.exists(records, F.isnull),
            "the JSON does not hold records",
        )
        .when(_is_json_lines() & (F.size(records) > 1), "a line holds several records")
        .when(
            F.isnotnull("Document.corrupt"),
            "a Row ID or Quantity is not an integer, or a Discount or Profit is not a number",
        )
    )
