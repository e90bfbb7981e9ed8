"""Read the source tables and conform them to the raw schemas."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.parsing import day_first_date, is_bad_price, price


def conform_orders(order_lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Conform source order lines to the column names and types of the raw order table.

    Columns are matched by name, and extra columns pass through. Invalid dates become null. An
    unparseable price becomes null and sets ``BadPrice``; if ``strict``, it raises ``ValueError``
    eagerly, so the load fails even if no downstream step reads the price.
    """
    if strict and (invalid_row := order_lines.where(is_bad_price("price")).first()):
        raise ValueError(
            f"order line {invalid_row.row_id} has the unreadable price {invalid_row.price!r}"
        )
    return order_lines.withColumns(
        {
            "order_date": day_first_date("order_date"),
            "ship_date": day_first_date("ship_date"),
            "price": price("price"),
            "BadPrice": is_bad_price("price"),
        }
    ).withColumnsRenamed(schemas.ORDER_HEADERS)


def clean_lines(order_lines: DataFrame) -> DataFrame:
    """Return source order lines with parsed types and reporting column names."""
    conformed = conform_orders(order_lines).withColumnRenamed(
        "received_at", "ReceivedAt"
    )
    return schemas.with_reporting_names(conformed)


class FileLocations(NamedTuple):
    """Paths to the order, customer and product source files."""

    orders: str
    customers: str
    products: str


class SalesTables(NamedTuple):
    """The three tables joined during enrichment, with reporting column names."""

    lines: DataFrame
    customers: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class SourceCatalog:
    """A directory of source tables, each stored as a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> str:
        """Return the path to a table."""
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def archives(self) -> FileLocations:
        """Return the paths to the archives of unparsed order, customer and product files."""
        table_names = "order_files", "customer_workbooks", "product_files"
        return FileLocations(*map(self.location, table_names))

    def read(self, table_name: str) -> DataFrame:
        """Read a source table without transforming it."""
        return self.spark.read.schema(schemas.SOURCE_SCHEMAS[table_name]).parquet(
            self.location(table_name)
        )

    def raw_orders(self) -> DataFrame:
        """Return the order lines in the eleven-field raw order schema."""
        return conform_orders(self.read("order_lines")).select(
            *schemas.ORDER_HEADERS.values()
        )

    def raw_customers(self) -> DataFrame:
        """Return the customer rows with the workbook headers as column names."""
        return self.read("customer_rows").withColumnsRenamed(schemas.CUSTOMER_HEADERS)

    def raw_products(self) -> DataFrame:
        """Return the product rows with the product file headers as column names."""
        return self.read("product_rows").withColumnsRenamed(schemas.PRODUCT_HEADERS)

    def lines(self) -> DataFrame:
        """Return typed order lines with reporting column names, including ``ReceivedAt``."""
        return clean_lines(self.read("order_lines"))

    def customers(self, *extra_headers: str) -> DataFrame:
        """Return the customer reporting columns, plus any ``extra_headers``."""
        selected = self.raw_customers().select(
            *schemas.REQUIRED_CUSTOMER_HEADERS, *extra_headers
        )
        return schemas.with_reporting_names(selected)

    def customer_updates(self) -> DataFrame:
        """Return the customer change log with reporting column names."""
        renames = schemas.CUSTOMER_HEADERS | {
            "update_id": "UpdateID",
            "changed_at": "ChangedAt",
        }
        return schemas.with_reporting_names(
            self.read("customer_updates").withColumnsRenamed(renames)
        )

    def products(self, *extra_headers: str) -> DataFrame:
        """Return the product reporting columns, plus any ``extra_headers``."""
        selected = self.raw_products().select(
            *schemas.REQUIRED_PRODUCT_HEADERS, *extra_headers
        )
        return schemas.with_reporting_names(selected)

    def sales(self) -> SalesTables:
        """Return the order line, customer and product tables."""
        return SalesTables(self.lines(), self.customers(), self.products())
