"""Read product files: CSV with a header line and one record per line.

Spark's CSV reader applies the first file's columns to every file in a folder by position, which
would silently misalign files with a different column order. This module parses each line against
the header of its own file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import REQUIRED_PRODUCT_HEADERS
from tillbook.sources.files import read_lines_with_header
from tillbook.sources.load import LoadResult
from tillbook.sources.sheets import build_table, validate_sheets

# Matches a field and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def load_products(spark: SparkSession, location: str) -> LoadResult:
    """Read product files, skipping blank lines and allowing missing or extra fields."""
    lines_df = read_lines_with_header(spark, location, _parse_header)
    parsed_df = lines_df.where(F.isnull("Line") | F.col("Line").rlike(r"\S")).select(
        "FileName",
        F.lit(None).cast("string").alias("Problem"),
        "Header",
        parse_csv_line(F.col("Line")).alias("Cells"),
    )
    return validate_sheets(parsed_df, REQUIRED_PRODUCT_HEADERS, location)


def build_product_table(
    load_result: LoadResult, *, infer_types: bool = False
) -> DataFrame:
    """Build the raw product table, with a column for every header."""
    return build_table(load_result, REQUIRED_PRODUCT_HEADERS, infer_types=infer_types)


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted, untrimmed fields."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(is_quoted, unescaped).otherwise(field)

    line = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _parse_header(first_line: Column) -> Column:
    return parse_csv_line(F.regexp_replace(first_line, "^\N{BYTE ORDER MARK}", ""))
