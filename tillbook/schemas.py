"""Source schemas and column name mappings.

Each field has three names across the pipeline: ``customer_id`` in the source tables,
``Customer ID`` in files and raw tables, and ``CustomerID`` from enrichment onward.
"""

from pyspark.sql import DataFrame

# Maps source column names to order file field names for the eleven order line fields.
ORDER_HEADERS = {
    "row_id": "Row ID",
    "order_id": "Order ID",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "product_id": "Product ID",
    "quantity": "Quantity",
    "price": "Price",
    "discount": "Discount",
    "profit": "Profit",
}
ORDER_COLUMNS = tuple(ORDER_HEADERS)

# Maps source column names to customer workbook headers.
CUSTOMER_HEADERS = {
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "country": "Country",
    "segment": "Segment",
    "email": "Email",
    "phone": "Phone",
    "notes": "Notes",
}

# Maps source column names to product file headers.
PRODUCT_HEADERS = {
    "product_id": "Product ID",
    "category": "Category",
    "sub_category": "Sub-Category",
    "product_name": "Product Name",
}

# Headers required for reporting. A file missing any of them is rejected.
REQUIRED_CUSTOMER_HEADERS = ("Customer ID", "Customer Name", "Country", "Segment")
REQUIRED_PRODUCT_HEADERS = ("Product ID", "Category", "Sub-Category")

_ORDER_LINE_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, product_id string, quantity int, price string, discount double, "
    "profit double"
)
_CUSTOMER_SCHEMA = (
    "customer_id string, customer_name string, country string, segment string"
)

# Schemas of the source tables, before any cleaning.
SOURCE_SCHEMAS = {
    "order_lines": f"{_ORDER_LINE_SCHEMA}, received_at timestamp_ntz",
    "order_corrections": (
        f"change_id bigint, {_ORDER_LINE_SCHEMA}, is_delete boolean, changed_at timestamp_ntz"
    ),
    "customer_rows": f"{_CUSTOMER_SCHEMA}, email string, phone string, notes string",
    "customer_updates": f"update_id bigint, {_CUSTOMER_SCHEMA}, changed_at timestamp_ntz",
    "product_rows": "product_id string, category string, sub_category string, product_name string",
}


def with_reporting_names(df: DataFrame) -> DataFrame:
    """Rename headers to reporting names: ``Sub-Category`` becomes ``SubCategory``."""
    return df.toDF(*(name.replace(" ", "").replace("-", "") for name in df.columns))
