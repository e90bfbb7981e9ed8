"""Shared helpers for CSV files and workbooks, whose header row names the columns in any order.

Both are parsed into rows of ``FileName`` and the parallel arrays ``Header`` and ``Cells``. An empty
cell is null or an empty string. Each file also has a header-only row with null ``Cells``. Formats
that store cell types provide them in ``Kinds``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import narrowest_type
from tillbook.sources.load import LoadResult, validate_files

# Spark plans very wide tables slowly, so the rarest headers beyond this limit go in one map column.
MAX_TOP_LEVEL_COLUMNS = 512
OVERFLOW_COLUMN = "OtherColumns"


def validate_sheets(
    parsed_df: DataFrame, required_headers: Sequence[str], location: str
) -> LoadResult:
    """Validate parsed files, also rejecting those missing any of the ``required_headers``."""
    missing_headers = F.array_except(F.lit(list(required_headers)), "Header")
    header_error = F.when(
        F.isnull("Cells") & (F.size(missing_headers) > 0),
        F.concat(F.lit("the header lacks "), F.array_join(missing_headers, ", ")),
    )
    validation_columns = {
        "Problem": F.coalesce("Problem", header_error),
        "IsRecord": F.isnotnull("Cells"),
    }
    return validate_files(parsed_df.withColumns(validation_columns), location)


def get_cell(header: str) -> Column:
    """Return the cell text for the first occurrence of ``header``, or null if empty or missing."""
    text = F.get("Cells", (F.array_position("Header", header) - 1).cast("int"))
    return F.nullif(text, F.lit(""))


def infer_column_types(load_result: LoadResult) -> DataFrame:
    """Infer the narrowest type for each column that fits its values across all valid files.

    Returns ``ColumnName``, ``InferredType``, the number of ``Files`` that have the column and its
    count of non-empty values, ``FilledValues``.
    """
    is_record = F.col("IsRecord")
    empty_array = F.array().cast("array<string>")
    cell_types = F.col("Kinds") if "Kinds" in load_result.sound.columns else F.lit(None)
    fields = F.arrays_zip(
        F.when(is_record, F.col("Header")).otherwise(F.array_distinct("Header")),
        F.coalesce("Cells", empty_array),
        F.coalesce(cell_types, empty_array),
    )
    value_type = F.coalesce(F.nullif("Kind", F.lit("number")), narrowest_type("Text"))
    return (
        load_result.sound.select(
            is_record, F.inline(fields).alias("ColumnName", "Text", "Kind")
        )
        .where(F.col("ColumnName") != "")
        .withColumn("Text", F.nullif("Text", F.lit("")))
        .groupBy("ColumnName")
        .agg(
            _common_type(F.collect_set(value_type)).alias("InferredType"),
            F.count_if(~is_record).alias("Files"),
            F.count("Text").alias("FilledValues"),
        )
    )


def build_table(
    load_result: LoadResult,
    leading: Sequence[str],
    *,
    infer_types: bool = False,
    leading_as_text: bool = False
) -> DataFrame:
    """Return the records with ``FileName`` and a column for each header found in any valid file.

    The ``leading`` headers come first and are always present; the rest are sorted by name. Columns
    are strings, which preserves IDs such as ``0012``, unless ``infer_types`` is set. If there are
    more than ``MAX_TOP_LEVEL_COLUMNS`` other headers, the least frequent are stored as strings in
    the ``OVERFLOW_COLUMN`` map.
    """
    if infer_types:
        stats_df = infer_column_types(load_result)
    else:
        headers = F.explode(F.array_distinct("Header")).alias("ColumnName")
        stats_df = (
            load_result.sound.where(~F.col("IsRecord"))
            .select(headers)
            .where("ColumnName != ''")
        )
        stats_df = stats_df.groupBy("ColumnName").agg(F.count("*").alias("Files"))
        stats_df = stats_df.withColumn("InferredType", F.lit("string"))
    is_leading = F.col("ColumnName").isin(*leading)
    max_columns = len(leading) + MAX_TOP_LEVEL_COLUMNS
    ranked = stats_df.orderBy(is_leading.desc(), F.desc("Files"), "ColumnName").take(
        max_columns + 1
    )
    leading_types = dict.fromkeys(leading, "string")
    types = leading_types | dict(
        sorted((row.ColumnName, row.InferredType) for row in ranked[:max_columns])
    )
    columns = _columns(types | leading_types if leading_as_text else types)
    if len(ranked) > max_columns:
        columns.append(_overflow_cells(list(types)).alias(OVERFLOW_COLUMN))
    return load_result.records().select("FileName", *columns)


def _columns(types: Mapping[str, str]) -> list[Column]:
    # Headers are case-sensitive but Spark column names are not, so add a suffix on collision.
    columns = []
    used_names = {"filename", OVERFLOW_COLUMN.lower()}
    for header, data_type in types.items():
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(get_cell(header).cast(data_type).alias(name))
    return columns


def _overflow_cells(top_level_headers: list[str]) -> Column:
    """Map each header not in ``top_level_headers`` to its first cell, omitting empty values."""
    indexed_headers = F.transform(
        "Header", lambda name, i: F.struct(name.alias("name"), i.alias("at"))
    )

    def build_entries(sorted_headers: Column) -> Column:
        deduplicated = F.filter(
            sorted_headers,
            lambda h, i: (i == 0) | (h["name"] != sorted_headers[i - 1]["name"]),
        )
        overflow_headers = F.filter(
            deduplicated, lambda h: ~h["name"].isin("", *top_level_headers)
        )
        return F.transform(
            overflow_headers, lambda h: F.struct(h["name"], F.get("Cells", h["at"]))
        )

    # Wrap in a single-element array so the sort is evaluated once rather than once per header.
    cells = F.map_from_entries(
        F.transform(F.array(F.sort_array(indexed_headers)), build_entries)[0]
    )
    return F.map_filter(cells, lambda _, text: text != "")


def _common_type(types: Column) -> Column:
    def all_types_in(*type_names: str) -> Column:
        return F.size(F.array_except(types, F.lit(list(type_names)))) == 0

    return (
        F.when(F.size(types) <= 1, F.coalesce(F.get(types, 0), F.lit("string")))
        .when(all_types_in("int", "bigint"), "bigint")
        .when(all_types_in("int", "bigint", "double"), "double")
        .when(all_types_in("date", "timestamp_ntz"), "timestamp_ntz")
        .otherwise("string")
    )
