"""The customer dimension: current state, SCD Type 2 history and point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import line_totals, sum_columns
from tillbook.operators.ordering import RANGE_ID, partition_by_range
from tillbook.operators.picks import first_row_per_key, max_row_per_key
from tillbook.storage.table import Table

# Columns that an update overwrites, even with nulls.
STATE_COLUMNS = ("CustomerName", "Country", "Segment")

# Sort key that orders a customer's updates from oldest to newest.
UPDATE_ORDER = ("ChangedAt", "UpdateID")


def deduplicate_initial_customers(customers: DataFrame) -> DataFrame:
    """Keep the first row per non-null customer id, ordered by name, country and segment."""
    return first_row_per_key(
        customers.select("CustomerID", *STATE_COLUMNS), "CustomerID"
    )


def open_customer_table(customers: DataFrame, path: str) -> Table:
    """Open the current customer table at ``path``, seeding it from ``customers`` if missing."""
    table = Table(customers.sparkSession, path)
    if not table.exists:
        audit_defaults = {
            "ChangedAt": F.lit(None).cast("timestamp_ntz"),
            "UpdateID": F.lit(None).cast("bigint"),
            "Outcome": F.lit("kept"),
        }
        table.replace(
            deduplicate_initial_customers(customers).withColumns(audit_defaults)
        )
    return table


def upsert_customers(table: Table, updates: DataFrame) -> None:
    """Upsert the latest update for each customer, ignoring stale and duplicate updates.

    ``Outcome`` is 'kept' (unchanged since the initial load), 'updated' or 'inserted'.
    """
    candidates = table.read().unionByName(updates, allowMissingColumns=True)
    in_initial_load = F.bool_or(F.col("Outcome") != "inserted").alias("FromStart")
    outcome = (
        F.when(F.isnull("ChangedAt"), "kept")
        .when(F.col("FromStart"), "updated")
        .otherwise("inserted")
    )
    latest = max_row_per_key(candidates, ["CustomerID"], UPDATE_ORDER, in_initial_load)
    table.replace(latest.withColumn("Outcome", outcome).drop("FromStart"))


def build_customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with each ``Version`` valid over ``[ValidFrom, ValidTo)``.

    The initial row has a null ``ValidFrom`` and the current version a null ``ValidTo``. No-op
    updates create no version. The log may be heavily skewed towards one account, so timelines are
    range-partitioned, processed separately and combined using one summary row per range.
    """
    deduped_updates = max_row_per_key(
        updates, ["CustomerID", "ChangedAt"], ["UpdateID"]
    )
    timeline = deduplicate_initial_customers(customers).unionByName(
        deduped_updates, allowMissingColumns=True
    )
    states = timeline.select(
        "CustomerID",
        F.col("ChangedAt").alias("ValidFrom"),
        F.struct(*STATE_COLUMNS).alias("State"),
    )
    range_window = Window.partitionBy("CustomerID", RANGE_ID).orderBy("ValidFrom")
    # Null for the first row of a range, because its predecessor is in another range.
    is_changed = F.col("State") != F.lag("State").over(range_window)
    partitioned = partition_by_range(states, "CustomerID", "ValidFrom").withColumn(
        "Changes", is_changed
    )
    return (
        partitioned.join(
            _get_range_boundary_state(partitioned), ["CustomerID", RANGE_ID]
        )
        .where(F.coalesce("Changes", "FirstChanges"))
        .select(
            "CustomerID",
            (F.col("VersionsBefore") + F.row_number().over(range_window))
            .cast("int")
            .alias("Version"),
            "State.*",
            "ValidFrom",
            F.coalesce(F.lead("ValidFrom").over(range_window), "NextChange").alias(
                "ValidTo"
            ),
        )
    )


def profit_by_segment_as_of(
    lines: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Sum ``Lines`` and ``Profit`` by year and customer segment as of the start of the order date.

    Orders and updates are pre-aggregated to one row per customer and day, so the window that
    forward-fills the segment is bounded by the number of days, even for the skewed guest account.
    """
    daily_orders = lines.groupBy("CustomerID", F.col("OrderDate").alias("Day")).agg(
        *line_totals()
    )
    change_date = F.col("ChangedAt").cast("date")
    effective_date = F.when(F.col("ChangedAt") == change_date, change_date).otherwise(
        change_date + 1
    )
    # Wrap the segment in a struct so that an update to null is also forward-filled.
    state = F.struct("Segment")
    daily_changes = updates.groupBy("CustomerID", effective_date.alias("Day")).agg(
        F.max_by(state, F.struct(*UPDATE_ORDER)).alias("State")
    )
    initial_states = deduplicate_initial_customers(customers).select(
        "CustomerID", state.alias("State")
    )
    timeline = daily_orders.unionByName(
        daily_changes, allowMissingColumns=True
    ).unionByName(initial_states, allowMissingColumns=True)
    # Null days sort first: the initial state, then the orders without a valid date.
    fill_window = (
        Window.partitionBy("CustomerID")
        .orderBy("Day", F.isnull("State"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "Segment", F.last("State", ignorenulls=True).over(fill_window)["Segment"]
        )
        .where(F.isnotnull("Lines"))
        .groupBy(F.year("Day").alias("Year"), "Segment")
        .agg(*sum_columns("Lines", "Profit"))
    )


def _get_range_boundary_state(partitioned: DataFrame) -> DataFrame:
    """Compute the values of each timeline range that depend on earlier and later ranges.

    These are whether its first row is a change, the number of earlier versions, and the time of
    the first change after the range.
    """
    summaries = partitioned.groupBy("CustomerID", RANGE_ID).agg(
        F.min(F.struct("ValidFrom", "State")).alias("First"),
        F.max(F.struct("ValidFrom", "State")).alias("Last"),
        F.count_if("Changes").alias("LaterChanges"),
        F.min(F.when(F.col("Changes"), F.col("ValidFrom"))).alias("FirstLaterChange"),
    )
    asc_window = Window.partitionBy("CustomerID").orderBy(RANGE_ID)
    desc_window = Window.partitionBy("CustomerID").orderBy(F.desc(RANGE_ID))
    preceding, following = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    first_row_changed = F.col("FirstChanges")
    version_count = F.col("LaterChanges") + first_row_changed.cast("int")
    first_change_at = F.when(first_row_changed, F.col("First.ValidFrom")).otherwise(
        F.col("FirstLaterChange")
    )
    return summaries.withColumn(
        "FirstChanges",
        ~F.col("First.State").eqNullSafe(F.lag("Last.State").over(asc_window)),
    ).select(
        "CustomerID",
        RANGE_ID,
        first_row_changed,
        F.coalesce(F.sum(version_count).over(preceding), F.lit(0)).alias(
            "VersionsBefore"
        ),
        F.min(first_change_at).over(following).alias("NextChange"),
    )
