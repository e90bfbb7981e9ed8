"""Source file writers for tests, and pure-Python reference parsers to validate Spark against."""

import csv
import io
import json
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

from tests.shops import append_rows, read_table
from tillbook.schemas import (
    ORDER_HEADERS,
    REQUIRED_CUSTOMER_HEADERS,
    REQUIRED_PRODUCT_HEADERS,
)

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawCell(str):
    """Raw XML following a cell's reference, for cells that a plain value cannot express."""


def workbook(
    rows: Sequence[Sequence], *, shared: bool = False, in_1904: bool = False
) -> bytes:
    """Build an XLSX workbook with ``rows`` on its first tab, which is not the ZIP's first sheet.

    Cell style 1 is a built-in date format and style 2 is a custom one.
    """
    strings: list[str] = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{value:d}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        if shared:
            return f't="s"><v>{len(strings) - 1}</v>'
        return f't="inlineStr"><is>{strings[-1]}</is>'

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        xml_rows = (
            "".join(
                f'<c r="{chr(ord("A") + column)}{row_number}" {render_cell(value)}</c>'
                for column, value in enumerate(row)
                if value is not None
            )
            for row_number, row in enumerate(sheet_rows, 1)
        )
        data = "".join(f"<row>{cells}</row>" for cells in xml_rows)
        return f'<worksheet xmlns="{_MAIN}"><sheetData>{data}</sheetData></worksheet>'

    targets = {
        "later": ("worksheet", "worksheets/sheet1.xml"),
        "first": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "strings": ("sharedStrings", "sharedStrings.xml"),
        "looks": ("styles", "styles.xml"),
    }
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_LINKS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    parts = {
        "workbook.xml": (
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><workbookPr date1904="{in_1904:d}"/>'
            '<sheets><sheet name="B" r:id="first"/><sheet name="A" r:id="later"/></sheets>'
            "</workbook>"
        ),
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "worksheets/sheet1.xml": render_sheet(
            [REQUIRED_CUSTOMER_HEADERS, ["not", "on", "first", "tab"]]
        ),
        "worksheets/sheet2.xml": render_sheet(rows),
        "sharedStrings.xml": f"<sst>{''.join(f'<si>{text}</si>' for text in strings)}</sst>",
        "styles.xml": (
            '<styleSheet><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>'
            "</styleSheet>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def to_order_record(order_line: dict) -> dict:
    """Convert an order line to a record keyed by the order file headers."""
    return {header: order_line[column] for column, header in ORDER_HEADERS.items()}


def as_folder(parent: Path, table: str, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        path = parent / table / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(parent / table)


def as_archive(parent: Path, table: str, files: Mapping[str, str | bytes]) -> str:
    column = "file_bytes" if table == "customer_workbooks" else "file_text"
    append_rows(
        parent, table, [{"file_name": name, column: files[name]} for name in files]
    )
    return str(parent / f"{table}.parquet")


def to_date(text: str | None) -> date | None:
    if text is None or not re.fullmatch(r"\d\d?/\d\d?/\d{4}", text, re.ASCII):
        return None
    try:
        return datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def to_number(text: str | None) -> float | None:
    is_numeric = text is not None and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+) *", text, re.ASCII
    )
    return float(text) if is_numeric else None


def to_cents(amount: float) -> Decimal:
    return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def sum_profits(amounts: Sequence[float | None]) -> float | None:
    rounded_amounts = [to_cents(amount) for amount in amounts if amount is not None]
    return float(sum(rounded_amounts)) if rounded_amounts else None


def read_archive(data_dir: str, table: str) -> dict[str, list[dict] | None]:
    """Map each file name in an archive to its header-keyed records, or to None if it is invalid."""
    parse_file = {
        "order_files": lambda file: _parse_orders(file["file_name"], file["file_text"]),
        "customer_workbooks": lambda file: _parse_customers(file["file_bytes"]),
        "product_files": lambda file: _parse_products(file["file_text"]),
    }[table]
    return {file["file_name"]: parse_file(file) for file in read_table(data_dir, table)}


def read_records(data_dir: str, table: str) -> list[dict]:
    """Return the records from all valid files in an archive, each with its ``FileName``."""
    files = read_archive(data_dir, table)
    return [
        record | {"FileName": name} for name in files for record in files[name] or []
    ]


def _parse_orders(file_name: str, text: str) -> list[dict] | None:
    try:
        if file_name.endswith(".jsonl"):
            raw_records = [
                json.loads(line) for line in text.split("\n") if line.strip()
            ]
        else:
            raw_records = json.loads(text)
    except ValueError:
        return None
    records = [
        {field: record.get(field) for field in ORDER_HEADERS.values()}
        for record in raw_records
    ]
    numeric_types = {"Row ID": [int], "Quantity": [int]}
    numeric_types |= dict.fromkeys(["Price", "Discount", "Profit"], [int, float])
    for record in records:
        if isinstance(record["Price"], str):
            record["Price"] = to_number(record["Price"].rstrip("%"))
            if record["Price"] is None:
                return None
        if any(
            type(record[field]) not in (type(None), *allowed)
            for field, allowed in numeric_types.items()
        ):
            return None
        record |= {
            field: to_date(record[field]) for field in ("Order Date", "Ship Date")
        }
    return records


def _parse_products(text: str) -> list[dict] | None:
    header, *rows = csv.reader(re.split(r"\r?\n", text.removeprefix("\ufeff")))
    if not set(REQUIRED_PRODUCT_HEADERS) <= set(header):
        return None
    return [
        {name: field for name, field in zip(header, row) if field}
        for row in rows
        if row
    ]


def _parse_customers(content: bytes) -> list[dict] | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        path = f"xl/{part.removeprefix('/xl/')}"
        exists = path in archive.namelist()
        return (
            minidom.parseString(archive.read(path)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell) -> str:
        match cell.getAttribute("t"):
            case "s":
                return shared_strings[int(get_text(cell, "v"))]
            case "inlineStr":
                return get_text(cell, "t")
        return f"{Decimal(get_text(cell, 'v')).normalize():f}"

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    first_sheet_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    (part,) = (
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_id
    )
    header, *rows = (
        {
            cell.getAttribute("r")[0]: parse_cell(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in find_elements(part, "row")
    )
    if not set(REQUIRED_CUSTOMER_HEADERS) <= set(header.values()):
        return None
    records = (
        {header[column]: row[column] for column in row if row[column]} for row in rows
    )
    return [record for record in records if record]
