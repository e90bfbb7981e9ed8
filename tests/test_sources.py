"""Test order, customer and product ingestion. Personal data and corrupt files are synthetic."""

import json
import logging
from collections import Counter
from datetime import date, datetime

import pytest

from tests.comparison import sorted_rows
from tests.files import (
    RawCell,
    as_archive,
    as_folder,
    read_archive,
    read_records,
    to_number,
    workbook,
)
from tests.shops import ARCHIVE_SCHEMAS, line, write_shop
from tillbook.schemas import CUSTOMER_HEADERS, ORDER_HEADERS, PRODUCT_HEADERS
from tillbook.sources import queries
from tillbook.sources.customers_xlsx import build_customer_table, load_customers
from tillbook.sources.load import LoadResult
from tillbook.sources.orders_json import load_orders
from tillbook.sources.products_csv import load_products, build_product_table
from tillbook.sources.sheets import (
    OVERFLOW_COLUMN,
    MAX_TOP_LEVEL_COLUMNS,
    infer_column_types,
)

SHEET_HEADER = ["Customer ID", "Customer Name", "Country", "Segment"]
CSV_HEADER = "Product ID,Category,Sub-Category"


@pytest.fixture(params=[as_folder, as_archive])
def location(request, tmp_path):
    """Return a function that writes files to a folder or an archive; each test runs with both."""
    return lambda table, files: request.param(tmp_path, table, files)


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Lower the split thresholds so that files of a few kilobytes are treated as large."""
    monkeypatch.setattr("tillbook.sources.files.LARGE_FILE_BYTES", 4096)
    monkeypatch.setattr("tillbook.sources.files.PARTS_PER_DEAL", 100)
    monkeypatch.setattr("tillbook.sources.files.MIN_SPLIT_BYTES", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def record_counts(result: LoadResult) -> dict[str, int | None]:
    """Return each file's record count (None if rejected), asserting rejections have a reason."""
    files = result.files().collect()
    assert all(bool(file.Reason) != file.Loaded for file in files)
    assert len({file.FileName for file in files}) == len(files)
    return {file.FileName: file.Records if file.Loaded else None for file in files}


def test_order_fields_are_matched_by_name_and_cleaned(spark, location):
    records = [
        {
            "Profit": 1.005,
            "Price": "7%%",
            "Customer ID": "0012",
            "Order Date": "1/2/2021",
        },
        {
            "Row ID": 2**40,
            "Price": 1e21,
            "Ship Date": "31/02/2021",
            "Extra": {"a": [1]},
        },
        {"Row ID": 3, "Order ID": 77, "Quantity": -2, "Price": None, "Discount": 0},
        {},
    ]
    result = load_orders(
        spark, location("order_files", {"a.json": json.dumps(records, indent=2)})
    )
    non_null_fields = [
        {field: value for field, value in row.asDict().items() if value is not None}
        for row in result.records().drop("FileName").collect()
    ]
    assert non_null_fields == [
        {
            "Profit": 1.005,
            "Price": 7.0,
            "Customer ID": "0012",
            "Order Date": date(2021, 2, 1),
        },
        {"Row ID": 2**40, "Price": 1e21},
        {"Row ID": 3, "Order ID": "77", "Quantity": -2, "Discount": 0.0},
        {},
    ]


def test_order_file_load_is_all_or_nothing(spark, location, caplog):
    valid_record = '{"Row ID": 1, "Price": "2"}'
    bad_records = {
        "price-text": '{"Price": "n/a"}',
        "price-empty": '{"Price": ""}',
        "price-exponent-in-text": '{"Price": "1e3"}',
        "price-boolean": '{"Price": true}',
        "price-list": '{"Price": [1]}',
        "quantity-fraction": '{"Quantity": 1.5}',
        "quantity-text": '{"Quantity": "3"}',
        "quantity-too-large": '{"Quantity": 2147483648}',
        "row-id-too-large": '{"Row ID": 9223372036854775808}',
        "profit-text": '{"Profit": "1.5"}',
        "profit-nan": '{"Profit": "NaN"}',
        "profit-infinite": '{"Profit": 1e999}',
        "single-quotes": "{'Row ID': 1}",
        "not-an-object": "5",
        "null": "null",
        "cut-off": '{"Row ID": 1',
    }
    invalid = {f"{n}.json": f"[{valid_record}, {r}]" for n, r in bad_records.items()}
    invalid |= {
        f"{n}.jsonl": f"{valid_record}\n{r}\n{valid_record}"
        for n, r in bad_records.items()
    }
    invalid |= {
        "empty.json": "",
        "lines-in-json.json": f"{valid_record}\n{valid_record}",
        "lone-object.json": valid_record,
        "trailing-text.json": f"[{valid_record}] oops",
        "trailing-field.json": f'[{valid_record}], "more": 1',
        "two-arrays.json": f"[{valid_record}], [{valid_record}]",
        "array-in-lines.jsonl": f"[{valid_record}]",
        "two-on-a-line.jsonl": f"{valid_record}, {valid_record}",
    }
    valid = {
        "array.json": (f"[{valid_record}, {valid_record}]", 2),
        "no-records.json": ("[ ]\n", 0),
        "lines.jsonl": (f"{valid_record}\r\n\r\n  \n{valid_record}\n", 2),
        "empty.jsonl": ("", 0),
    }
    files = invalid | {name: text for name, (text, _) in valid.items()}
    with caplog.at_level(logging.WARNING, "tillbook"):
        result = load_orders(spark, location("order_files", files))
    assert record_counts(result) == dict.fromkeys(invalid) | {
        n: valid[n][1] for n in valid
    }
    assert result.records().count() == 4
    assert all(f"refused {name}:" in caplog.text for name in invalid)
    reasons = dict(result.refused.collect())
    assert "Quantity" in reasons["quantity-text.json"]
    assert "Price" in reasons["price-text.jsonl"]
    assert "cut off" in reasons["cut-off.json"]


def test_each_product_file_is_parsed_with_its_own_header(spark, location):
    files = {
        "plain.csv": f'{CSV_HEADER},Name\n0012, Home ,"Desk, ""Big""",12" wide\n\nP2,""\n,,,,x\n',
        "reordered.csv": '\ufeffCategory,"Sub-Category",Product ID\r\nToys,Kites,P3\r\n',
        "header-only.csv": CSV_HEADER,
        "header-again.csv": f"{CSV_HEADER}\n{CSV_HEADER}",
        "misspelt.csv": "Product ID,category,Sub-Category\nP4,Toys,Kites\n",
        "empty.csv": "",
    }
    result = load_products(spark, location("product_files", files))
    assert record_counts(result) == dict(zip(files, [3, 1, 0, 1, None, None]))
    assert sorted_rows(build_product_table(result).drop("FileName")) == [
        (None, None, None, None),
        ("0012", " Home ", 'Desk, "Big"', '12" wide'),
        ("P2", None, None, None),
        ("P3", "Toys", "Kites", None),
        ("Product ID", "Category", "Sub-Category", None),
    ]


def test_product_column_types_are_inferred_across_all_files(spark, location):
    files = {
        "a.csv": f"{CSV_HEADER},Stock,Cost,Active,Mixed,Unused\n1,x,y,5,2,true,1,\n",
        "b.csv": f"Mixed,Cost,Stock,stock,{CSV_HEADER}\nTRUE,2.5,3000000000,-4,2,x,\n",
        "unsound.csv": "Stock\nmany\n",
    }
    result = load_products(spark, location("product_files", files))
    assert sorted_rows(infer_column_types(result)) == [
        ("Active", "boolean", 1, 1),
        ("Category", "string", 2, 2),
        ("Cost", "double", 2, 2),
        ("Mixed", "string", 2, 2),
        ("Product ID", "int", 2, 2),
        ("Stock", "bigint", 2, 2),
        ("Sub-Category", "string", 2, 1),
        ("Unused", "string", 1, 0),
        ("stock", "int", 1, 1),
    ]
    df = build_product_table(result, infer_types=True).select(
        "Stock", "stock_", "Cost", "Active"
    )
    assert sorted_rows(df) == [(5, None, 2.0, True), (3_000_000_000, -4, 2.5, None)]


def test_large_files_are_split_across_tasks_and_validated_per_file(
    spark, location, small_splits, no_coalescing
):
    records = "".join(f'{{"Row ID": {n}}}\n' for n in range(2000))
    files = {
        "good.jsonl": records,
        "bad at the end.jsonl": records + "{",
        "small.json": "[{}]",
    }
    orders = load_orders(spark, location("order_files", files))
    assert record_counts(orders) == dict(zip(files, [2000, None, 1]))
    assert len(orders.sound.inputFiles()) > 8

    text = "Sub-Category,Category,Product ID\n" + "".join(
        f"s,c,P{n}\n" for n in range(2000)
    )
    products = build_product_table(
        load_products(spark, location("product_files", {"a.csv": text}))
    )
    assert sorted_rows(products) == sorted(
        ("a.csv", f"P{n}", "c", "s") for n in range(2000)
    )
    assert len(products.inputFiles()) > 4


def test_file_names_are_relative_to_source_location(spark, tmp_path):
    files = dict.fromkeys(
        ["north/a.json", "south/a.json", "100% sure + über.json"], "[{}]"
    )
    folder = as_folder(tmp_path, "order files", files)
    assert record_counts(load_orders(spark, folder)) == dict.fromkeys(files, 1)
    assert record_counts(load_orders(spark, f"{folder}/north/a.json")) == {"a.json": 1}


def test_hidden_files_in_folder_are_reported_as_rejected(spark, tmp_path):
    hidden = ["_b.json", ".c.json", "_parts/d.json", "e.json._COPYING_", "_f.jsonl"]
    visible = ["a.json", "_day=1/g.json"]
    result = load_orders(
        spark, as_folder(tmp_path, "orders", dict.fromkeys(hidden + visible, "[{}]"))
    )
    assert record_counts(result) == dict.fromkeys(hidden) | dict.fromkeys(visible, 1)
    assert all("hidden" in reason for _, reason in result.refused.collect())


def test_wide_file_loads_alongside_other_files_without_data_loss(spark, tmp_path):
    extra = {f"h{n}": str(n) for n in range(20_000)}
    files = {
        "wide.csv": f"{CSV_HEADER},{','.join(extra)},h9999,zz\nP1,A,a,{','.join(extra.values())},x",
        "a.csv": f"{CSV_HEADER},weight\nP2,B,b,7",
        "b.csv": f"{CSV_HEADER},weight\nP3,B,b,8",
    }
    archive = [{"file_name": name, "file_text": text} for name, text in files.items()]
    products_df = queries.raw_products_from_csv(
        spark, write_shop(tmp_path, product_files=archive)
    )
    assert products_df.count() == 3
    wide, narrow, _ = (
        row.asDict() for row in spark.table("raw_products").sort("Product ID").collect()
    )
    assert (narrow["weight"], narrow[OVERFLOW_COLUMN], len(narrow)) == (
        "7",
        {},
        MAX_TOP_LEVEL_COLUMNS + 4,
    )
    assert {name: wide[name] for name in extra if name in wide} | wide[
        OVERFLOW_COLUMN
    ] == extra


@pytest.mark.parametrize("shared", [True, False])
def test_workbook_text_round_trips(spark, location, shared):
    rows = [
        ("007", " Zoe\u0308  <&> ", None, "Private"),
        ("C2", "two\nlines", "Норланд", None),
        ("C2", "two\nlines", "Норланд", None),
        (None, "x" * 30_000, None, None),
    ]
    sheet = [row[::-1] for row in (SHEET_HEADER, [], *rows, ["", "", "", ""])]
    files = {"a.xlsx": workbook(sheet, shared=shared)}
    df = build_customer_table(
        load_customers(spark, location("customer_workbooks", files))
    )
    assert df.columns == ["FileName", *SHEET_HEADER]
    assert sorted_rows(df.drop("FileName")) == sorted_rows(rows)


def test_workbook_cells_are_read_as_strings(spark, tmp_path):
    rich_text_xml = "<r><t>Jo</t></r><r><t>an</t></r><rPh><t>a reading aid</t></rPh>"
    expected_by_cell = {
        RawCell(f't="inlineStr"><is>{rich_text_xml}</is>'): "Joan",
        RawCell('t="str"><f>A1</f><v>computed</v>'): "computed",
        RawCell("><v>1.2345E4</v>"): "12345",
        "a_x000D_b": "a\rb",
        90210.0: "90210",
        0.25: "0.25",
        True: "true",
    }
    files = {"a.xlsx": workbook([SHEET_HEADER, *([cell] for cell in expected_by_cell)])}
    df = build_customer_table(
        load_customers(spark, as_folder(tmp_path, "customers", files))
    )
    assert [row["Customer ID"] for row in df.collect()] == list(
        expected_by_cell.values()
    )


def test_invalid_workbooks_are_rejected(spark, location):
    valid_workbook = workbook([SHEET_HEADER, ["C1"]])
    files = {
        "sound.xlsx": valid_workbook,
        "header-only.xlsx": workbook([SHEET_HEADER]),
        "no-segment.xlsx": workbook([SHEET_HEADER[:3], ["C1"]]),
        "no-rows.xlsx": workbook([]),
        "damaged-late.xlsx": workbook(
            [SHEET_HEADER, ["C1"], [RawCell('t="s"><v>999</v>')]]
        ),
        "cut-off.xlsx": valid_workbook[: len(valid_workbook) // 2],
        "text.xlsx": b"Customer ID",
        "empty.xlsx": b"",
    }
    result = load_customers(spark, location("customer_workbooks", files))
    assert record_counts(result) == dict.fromkeys(files) | {
        "sound.xlsx": 1,
        "header-only.xlsx": 0,
    }


def test_workbook_column_types_are_inferred_from_cell_types(spark, tmp_path):
    header = [*SHEET_HEADER, "Visits", "Score", "Member", "Since", "Seen", "Code"]
    date_cell = RawCell('s="1"><v>366</v>')
    timestamp_cell = RawCell('s="2"><v>366.5</v>')
    first_row = ["007", "A", "N", "S", 3, 1, True, date_cell, timestamp_cell, 1234]
    second_row = ["008", "B", "N", "S", 4, 0.5, False, date_cell, date_cell, "AB 12"]
    files = {
        "a.xlsx": workbook([header, first_row]),
        "b.xlsx": workbook([header, second_row], in_1904=True),
    }
    result = load_customers(spark, as_folder(tmp_path, "customers", files))
    df = build_customer_table(result, infer_types=True).select(
        "Customer ID", *header[4:]
    )
    expected_types = [
        "string",
        "int",
        "double",
        "boolean",
        "date",
        "timestamp_ntz",
        "string",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert sorted_rows(df) == [
        ("007", 3, 1.0, True, date(1900, 12, 31), datetime(1900, 12, 31, 12), "1234"),
        ("008", 4, 0.5, False, date(1905, 1, 1), datetime(1905, 1, 1), "AB 12"),
    ]


def test_type_inference_jobs_apply_and_report_inferred_types(spark, tmp_path):
    sheets = {
        "a.xlsx": [[*SHEET_HEADER, "Visits", "Member"], ["1", "A", "N", "S", 3, True]],
        "b.xlsx": [[*SHEET_HEADER, "Visits"], ["2", "B", "N", "S", 0.5]],
    }
    csv_files = {
        "a.csv": f"{CSV_HEADER},Cost,Active\nP,x,y,2,true",
        "b.csv": f"{CSV_HEADER},Cost\nQ,x,y,",
    }
    data_dir = write_shop(
        tmp_path,
        customer_workbooks=[
            {"file_name": n, "file_bytes": workbook(sheets[n])} for n in sheets
        ],
        product_files=[
            {"file_name": name, "file_text": text} for name, text in csv_files.items()
        ],
    )
    assert queries.workbook_type_inference(spark, data_dir).dtypes[-2:] == [
        ("Member", "boolean"),
        ("Visits", "double"),
    ]
    assert queries.typed_products(spark, data_dir).dtypes[-2:] == [
        ("Active", "boolean"),
        ("Cost", "int"),
    ]
    assert set(sorted_rows(queries.workbook_column_types(spark, data_dir))) > {
        ("Customer ID", "string", 2, 2),
        ("Member", "boolean", 1, 1),
        ("Visits", "double", 2, 2),
    }
    assert set(sorted_rows(queries.product_csv_type_inference(spark, data_dir))) > {
        ("Active", "boolean", 1, 1),
        ("Cost", "int", 2, 1),
    }


def test_strict_cleaning_fails_on_unparseable_price(spark, tmp_path, small_dir):
    assert queries.raw_orders_cleaned(spark, small_dir, strict=True).count() == 9
    data_dir = write_shop(
        tmp_path, order_lines=[line(1, price=None), line(2, price="")]
    )
    with pytest.raises(ValueError, match="order line 2"):
        queries.raw_orders_cleaned(spark, data_dir, strict=True)


def sample_rows(sample_dir: str, table: str, headers: list[str]) -> list[tuple]:
    records = read_records(sample_dir, table)
    return [
        tuple(record.get(header) for header in ("FileName", *headers))
        for record in records
    ]


def test_sample_order_files_match_reference_parser(spark, sample_dir):
    expected = sample_rows(sample_dir, "order_files", list(ORDER_HEADERS.values()))
    assert sorted_rows(queries.raw_orders_from_json(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_sample_workbooks_match_reference_parser(spark, sample_dir):
    headers = [*CUSTOMER_HEADERS.values(), "Postal Code"]
    expected = sorted_rows(sample_rows(sample_dir, "customer_workbooks", headers))
    assert sorted_rows(queries.raw_customers_from_xlsx(spark, sample_dir)) == expected
    typed_df = queries.workbook_type_inference(spark, sample_dir)
    string_df = typed_df.select(
        *(typed_df[name].cast("string") for name in ("FileName", *headers))
    )
    assert sorted_rows(string_df) == expected


def test_sample_product_files_match_reference_parser(spark, sample_dir):
    rows = sample_rows(
        sample_dir, "product_files", [*PRODUCT_HEADERS.values(), "List Price"]
    )
    expected = sorted_rows((*row[:-1], to_number(row[-1])) for row in rows)
    assert sorted_rows(queries.raw_products_from_csv(spark, sample_dir)) == expected
    typed_df = queries.typed_products(spark, sample_dir)
    assert {"int", "boolean"} <= {dtype for _, dtype in typed_df.dtypes}
    string_df = typed_df.select("FileName", *PRODUCT_HEADERS.values())
    assert sorted_rows(string_df) == [row[:-1] for row in expected]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.product_csv_type_inference, "product_files"),
        (queries.workbook_column_types, "customer_workbooks"),
    ],
)
def test_type_inference_scans_every_sample_value(spark, sample_dir, query, table):
    expected = Counter(
        header for record in read_records(sample_dir, table) for header in record
    )
    del expected["FileName"]
    assert (
        dict(query(spark, sample_dir).select("ColumnName", "FilledValues").collect())
        == expected
    )


def test_every_sample_file_is_reported_as_loaded_or_rejected(spark, large_dir):
    tables = dict(zip(("orders", "customers", "products"), ARCHIVE_SCHEMAS))
    expected = [
        (source, name, records is not None, len(records or []))
        for source, table in tables.items()
        for name, records in read_archive(large_dir, table).items()
    ]
    assert sorted_rows(queries.raw_tables_load(spark, large_dir)) == sorted(expected)
    for source in tables:
        expected_count = sum(file[-1] for file in expected if file[0] == source)
        assert spark.table(f"raw_{source}").count() == expected_count
    rejected_df = queries.refused_files(spark, large_dir).dropna().drop("Reason")
    assert sorted_rows(rejected_df) == sorted(
        file[:2] for file in expected if not file[2]
    )
