"""Open one XLSX workbook (ECMA-376) inside a task, with the standard library alone."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, time, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# What a damaged, encrypted or foreign file can raise while it is unpacked and read.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Ids of the built-in number formats that show a date.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_COLUMN_LETTERS = re.compile("[A-Z]{1,3}")
_ESCAPED_CHARACTERS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")

Row = tuple[list[str | None], list[str | None]]


class Workbook:
    """The first sheet, in tab order, of the workbook in ``content``."""

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        book = ElementTree.fromstring(self._zip.read("xl/workbook.xml"))
        parts = {}
        for link in ElementTree.fromstring(
            self._zip.read("xl/_rels/workbook.xml.rels")
        ):
            path = posixpath.normpath(
                posixpath.join("/xl", link.attrib["Target"])
            ).lstrip("/")
            parts[link.get("Id")] = parts[link.get("Type", "").rpartition("/")[2]] = (
                path
            )
        first_tab = book.findall("{*}sheets/{*}sheet")[0]
        self._sheet = parts[
            {_local_name(key): value for key, value in first_tab.items()}["id"]
        ]
        self._strings = [
            _text(item) for item in self._elements(parts.get("sharedStrings"), "si")
        ]
        self._date_styles = self._find_date_styles(parts.get("styles"))
        in_1904 = any(
            e.get("date1904") in ("1", "true") for e in book.findall("{*}workbookPr")
        )
        self._day_zero = datetime(1904, 1, 1) if in_1904 else datetime(1899, 12, 30)

    def rows(self) -> Iterator[Row]:
        """Each row as two lists by column: the cells' texts and their kinds, None where empty.

        A kind is ``string``, ``number``, ``boolean``, ``date`` or ``timestamp_ntz``.
        """
        for row in self._elements(self._sheet, "row"):
            texts, kinds, column = [], [], -1
            for cell in row.findall(_qualified_tag(row, "c")):
                address = cell.get("r")
                column = column + 1 if address is None else _column_index(address)
                left_out = [None] * (column + 1 - len(texts))
                texts += left_out
                kinds += left_out
                text, kind = self._value(cell)
                if text:
                    texts[column], kinds[column] = text, kind
            yield texts, kinds

    def _value(self, cell: Element) -> tuple[str | None, str]:
        stored = cell.get("t", "n")
        value = cell.findtext(_qualified_tag(cell, "v"))
        if stored == "inlineStr":
            return (
                "".join(map(_text, cell.findall(_qualified_tag(cell, "is")))),
                "string",
            )
        if not value:
            return None, "string"
        if stored == "s":
            return self._strings[int(value)], "string"
        if stored == "b":
            return ("true" if value in ("1", "true") else "false"), "boolean"
        if stored == "d":
            return _format_datetime(datetime.fromisoformat(value).replace(tzinfo=None))
        if stored != "n" or not math.isfinite(float(value)):
            return _unescape(value), "string"
        if cell.get("s", "0") in self._date_styles and 0 <= float(value) < 2_900_000:
            return _format_datetime(
                self._day_zero + timedelta(seconds=round(float(value) * 86_400, 3))
            )
        number = Decimal(value)
        return (
            str(int(number)) if number == int(number) else repr(float(value))
        ), "number"

    def _elements(self, part: str | None, name: str) -> Iterator[Element]:
        """Stream the elements of one name, dropping each after use so that memory stays flat."""
        if part is None:
            return
        with self._zip.open(part) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag.endswith(name) and _local_name(element.tag) == name:
                    yield element
                    element.clear()

    def _find_date_styles(self, part: str | None) -> set[str]:
        """A date is stored as a number of days; only the cell's style tells the two apart."""
        formats = set(_DATE_FORMAT_IDS)
        for custom in self._elements(part, "numFmt"):
            if re.search(
                "[dy]", _FORMAT_LITERAL.sub("", custom.get("formatCode", "")), re.I
            ):
                formats.add(custom.get("numFmtId"))
        return {
            str(index)
            for styles in self._elements(part, "cellXfs")
            for index, style in enumerate(styles)
            if style.get("numFmtId") in formats
        }


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _qualified_tag(parent: Element, name: str) -> str:
    """A child's full tag. Searching by it is many times faster than by the wildcard ``{*}``."""
    return parent.tag[: parent.tag.find("}") + 1] + name


def _column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not _COLUMN_LETTERS.fullmatch(letters):
        raise ValueError(f"{address!r} is not a cell address")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _text(item: Element) -> str:
    """Plain text or formatted runs, joined; phonetic guides are not part of the text."""
    runs = [item, *item.findall(_qualified_tag(item, "r"))]
    return "".join(
        [_unescape(run.findtext(_qualified_tag(run, "t"), "")) for run in runs]
    )


def _unescape(text: str) -> str:
    """Characters that XML cannot hold are stored as UTF-16 units, such as ``_x000D_``."""

    def decoded(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPED_CHARACTERS.sub(decoded, text) if "_x" in text else text


def _format_datetime(moment: datetime) -> tuple[str, str]:
    if moment.time() == time.min:
        return moment.date().isoformat(), "date"
    return moment.isoformat(" "), "timestamp_ntz"
