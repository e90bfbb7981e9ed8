"""Small shop datasets for tests. All people, addresses and malformed values are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schemas import SOURCE_SCHEMAS

ARCHIVE_SCHEMAS = {
    "order_files": "file_name string, file_text string, received_at timestamp_ntz",
    "customer_workbooks": "file_name string, file_bytes binary",
    "product_files": "file_name string, file_text string",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_shop(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all shop tables as Parquet. Tables that are not provided are written empty."""
    for table in SOURCE_SCHEMAS | ARCHIVE_SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def append_rows(data_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append rows to a table as one Parquet file. Missing columns are set to null."""
    fields = (
        field.split() for field in (SOURCE_SCHEMAS | ARCHIVE_SCHEMAS)[table].split(",")
    )
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in fields})
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{file_index:04d}.parquet")


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def line(row_id: int | None = 1, **changes) -> dict:
    """Build an order line from valid defaults, overridden by `changes`."""
    return {
        "row_id": row_id,
        "order_id": "O1",
        "order_date": "1/3/2023",
        "ship_date": "4/3/2023",
        "ship_mode": "Regular",
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": 1,
        "price": "10",
        "discount": 0.0,
        "profit": 1.0,
        "received_at": datetime(2023, 3, 1, 12),
    } | changes


def correction(
    change_id: int, row_id: int, day: int, is_delete: bool = False, **changes
) -> dict:
    cdc_fields = {
        "change_id": change_id,
        "is_delete": is_delete,
        "changed_at": datetime(2024, 1, day),
    }
    return line(row_id, **changes) | cdc_fields


def customer(customer_id: str | None, name: str | None, **changes) -> dict:
    identity_fields = {"customer_id": customer_id, "customer_name": name}
    return identity_fields | {"country": "Norland", "segment": "Private"} | changes


def product(
    product_id: str | None, category: str | None, sub_category: str | None
) -> dict:
    categories = {"category": category, "sub_category": sub_category}
    return {
        "product_id": product_id,
        "product_name": f"Plain {sub_category}",
    } | categories


def small_shop() -> dict[str, list[dict]]:
    """Build a hand-checkable dataset of nine order lines, one per rule of the profit job."""
    columns = "order_id", "order_date", "customer_id", "product_id", "price", "profit"
    lines = [
        ("O1", "21/8/2016", "C1", "P1", "7%", 63.686),
        (
            "O1",
            "21/8/2016",
            "C1",
            "P2",
            "12.5",
            -2.675,
        ),  # negative half-cent rounding tie
        (
            "O2",
            "1/2/2017",
            "C2",
            "P1",
            "10%%",
            1.005,
        ),  # just below the half cent as a double
        ("O3", "31/02/2017", "C2", "P2", "3", 10.0),  # invalid date
        ("O4", "05/06/2017", None, "P1", "1", 100.0),  # null customer ID
        ("O5", "05/06/2017", "C9", "P1", "1", 100.0),  # unknown customer
        ("O6", "05/06/2017", "C1", "P9", "1", 100.0),  # unknown product
        ("O7", "05/06/2017", "C3", "P1", "4", None),  # null profit
        (
            "O8",
            "06/06/2017",
            "C4",
            "P3",
            "4",
            5.0,
        ),  # shared customer name, duplicate product ID
    ]
    names = {"C1": "Ann", "C2": "Bob", "C3": "Cy", "C4": "Ann"}
    return {
        "order_lines": [
            line(n, **dict(zip(columns, row))) for n, row in enumerate(lines, 1)
        ],
        "customer_rows": [customer(*id_and_name) for id_and_name in names.items()],
        "product_rows": [
            product("P1", "Furniture", "Chairs"),
            product("P2", "Technology", "Phones"),
            product("P3", "Office", "Paper"),
            product("P3", "Office", "Binders"),
        ],
    }


def odd_shop(seed: int = 7) -> dict[str, list[dict]]:
    """Build a dataset with nulls, duplicates, ties, malformed text and skewed keys throughout."""
    rng = random.Random(seed)
    customer_ids = [f"C{n}" for n in range(40)] + ["007", "7", "", None]
    product_ids = [f"P{n}" for n in range(30)] + ["0012", "", None]

    def add_noise(value, *edge_cases):
        return value if rng.random() < 0.85 else rng.choice(edge_cases)

    def add_skew(hot_key, key):
        return hot_key if rng.random() < 1 / 3 else key

    def random_date() -> str | None:
        d = rng.randint(1, 31)
        m = rng.randint(1, 12)
        y = rng.choice([2020, 2022, 2023, 2024])
        edge_cases = (
            None,
            "",
            "1/2/21",
            "2021-02-01",
            " 1/2/2021",
            "1/2/2021\n",
            "1/1/0000",
            "1/1/1900",
        )
        return add_noise(
            rng.choice([f"{d}/{m}/{y}", f"{d:02}/{m:02}/{y}"]), *edge_cases
        )

    def random_timestamp() -> datetime:
        start = datetime(rng.choice([2021, 2022, 2023]), 12, 31)
        return start + timedelta(
            minutes=30 * rng.randrange(96), seconds=add_noise(0, 1, -1)
        )

    def random_line_fields() -> dict:
        return {
            "order_id": add_noise(
                add_skew("O0", f"O{rng.randrange(900)}"), None, "", "O1"
            ),
            "order_date": random_date(),
            "ship_date": random_date(),
            "ship_mode": add_noise("Regular", "regular", " Express", "Express", None),
            "customer_id": add_noise(
                add_skew("C0", rng.choice(customer_ids)), "c1", " C2", "C99"
            ),
            "product_id": add_noise(
                add_skew("P0", rng.choice(product_ids[3:])), "p1", "P2 ", "P99"
            ),
            "quantity": add_noise(rng.randint(1, 5), 0, -2, None),
            "price": add_noise(
                str(rng.randint(1, 9999) / 100), "7%%", " +.5 ", "", "n/a", "0", None
            ),
            "discount": add_noise(rng.choice([0.0, 0.1, 0.2, 0.4, 0.7]), -0.1, None),
            "profit": add_noise(
                rng.randint(-4000, 9000) / 200, 0.0, -0.004, 1.005, 1e9 + 0.005, None
            ),
        }

    def random_customer_fields() -> dict:
        names = (
            "Ann",
            "Anna",
            "ann ",
            "Bob",
            "Rob",
            "Zoë",
            "Zoe\u0308",
            "\U00020000",
            "Ａ",
        )
        return {
            "customer_name": add_noise(rng.choice(names), None, "", "4 2"),
            "country": add_noise("Norland", "norland", "Sudmark", None),
            "segment": rng.choice(["Private", "Private", "Enterprise", None]),
        }

    def random_contact_fields() -> dict:
        email = f"u{rng.randrange(90)}@shop.example"
        phone = f"555 01{rng.randrange(90):02}"
        return {
            "email": add_noise(rng.choice([email, f" {email.upper()}"]), "none", None),
            "phone": add_noise(rng.choice([phone, phone.replace(" ", "-")]), "0", None),
        }

    def random_categories() -> tuple:
        return add_noise(rng.choice("AB"), "a", None), add_noise(
            rng.choice("uvwxyz"), "U", "", None
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def random_row_id() -> int:
        return add_skew(5, rng.randrange(-20, 2500) * rng.choice([1, 1, 1, 70_001]))

    lines = [
        random_line_fields()
        | {
            "row_id": add_noise(random_row_id(), None, 6),
            "received_at": random_timestamp(),
        }
        for _ in range(5000)
    ]
    corrections = [
        random_line_fields()
        | {
            "change_id": n,
            "row_id": random_row_id(),
            "is_delete": n % 4 == 0,
            "changed_at": random_timestamp(),
        }
        for n in range(700)
    ]
    updates = [
        random_customer_fields()
        | {
            "update_id": n,
            "customer_id": add_skew("C0", f"C{n % 25 + 20}"),
            "changed_at": random_timestamp(),
        }
        for n in range(400)
    ]
    customers = [
        random_customer_fields() | random_contact_fields() | {"customer_id": c}
        for c in customer_ids + ["C0", "C5"]
    ]
    products = [
        product(p, *random_categories()) for p in product_ids + ["P0", "P5", "P5"]
    ]
    return {
        "order_lines": add_duplicates(lines),
        "order_corrections": add_duplicates(corrections),
        "customer_rows": add_duplicates(customers),
        "customer_updates": add_duplicates(updates),
        "product_rows": add_duplicates(products),
    }
