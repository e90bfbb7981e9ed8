"""Read customer workbooks: XLSX files whose first sheet has a header row.

A workbook is a zip archive and is not splittable, so each one is parsed by a single task.
The format itself limits a sheet to about a million rows.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.schemas import REQUIRED_CUSTOMER_HEADERS
from tillbook.sources import xlsx
from tillbook.sources.files import read_bytes
from tillbook.sources.load import LoadResult
from tillbook.sources.sheets import build_table, validate_sheets

# Pickle the reader by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 4096
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "FileName": pa.string(),
        "Problem": pa.string(),
        "Header": pa.list_(pa.string()),
        "Cells": pa.list_(pa.string()),
        "Kinds": pa.list_(pa.string()),
    }
)


def load_customers(spark: SparkSession, location: str) -> LoadResult:
    """Read the first sheet of each customer workbook. Empty rows are skipped."""
    rows = parse_workbooks(read_bytes(spark, location))
    return validate_sheets(rows, REQUIRED_CUSTOMER_HEADERS, location)


def build_customer_table(
    load_result: LoadResult, *, infer_types: bool = False
) -> DataFrame:
    """Build the raw customer table, with one column per header.

    Type inference uses the stored cell types, so digits in a text cell remain a string.
    """
    return build_table(load_result, REQUIRED_CUSTOMER_HEADERS, infer_types=infer_types)


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse workbooks (``FileName``, ``Bytes``) into the rows that ``validate_sheets`` expects."""

    def iter_sheet_rows(name: str, content: bytes) -> Iterator[dict]:
        try:
            rows = xlsx.Workbook(content).rows()
            header, _ = next(rows, ([], []))
            yield {"FileName": name, "Header": header}
            for cells, cell_types in rows:
                if any(cells):
                    yield {
                        "FileName": name,
                        "Header": header,
                        "Cells": cells,
                        "Kinds": cell_types,
                    }
        except xlsx.WORKBOOK_READ_ERRORS as error:
            yield {"FileName": name, "Problem": f"the workbook does not open: {error}"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in zip(*batch.columns))
        rows = (
            row
            for name, content in files
            for row in iter_sheet_rows(name.as_py(), content.as_py())
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _SHEET_ROW_SCHEMA)

    return workbooks.select("FileName", "Bytes").mapInArrow(
        parse_batches, from_arrow_schema(_SHEET_ROW_SCHEMA)
    )
