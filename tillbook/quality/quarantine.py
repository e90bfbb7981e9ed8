"""Quarantine order lines that would fail the load or cause silent data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import day_first_date, is_bad_price
from tillbook.storage.table import Table


def with_quarantine_reasons(order_lines: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed validation rules (empty for valid lines)."""
    order_date = F.col("_ordered")
    ship_date = F.col("_shipped")
    rules: dict[str, Column] = {
        "missing_id": (
            F.isnull("row_id")
            | F.isnull("order_id")
            | F.isnull("customer_id")
            | F.isnull("product_id")
        ),
        "bad_order_date": order_date.isNull(),
        "bad_ship_date": F.isnotnull("ship_date") & ship_date.isNull(),
        "ship_before_order": ship_date < order_date,
        "bad_price": is_bad_price("price"),
        "missing_profit": F.isnull("profit"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    parsed_dates = {
        "_ordered": day_first_date("order_date"),
        "_shipped": day_first_date("ship_date"),
    }
    return (
        order_lines.withColumns(parsed_dates)
        .withColumn("reasons", reasons)
        .drop(*parsed_dates)
    )


def quarantine_invalid_lines(
    order_lines: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the accepted lines and the full quarantined lines with their reasons.

    Both outputs are partitions of a single write, so the input is read once and every line lands in
    exactly one of them, even if the job is interrupted.
    """
    status = F.when(F.col("reasons") == "", "accepted").otherwise("quarantine")
    table = Table(order_lines.sparkSession, output_dir, partition_by="verdict")
    table.replace(with_quarantine_reasons(order_lines).withColumn("verdict", status))
    accepted = table.read(["accepted"]).drop("verdict", "reasons")
    return accepted, table.read(["quarantine"]).drop("verdict")
