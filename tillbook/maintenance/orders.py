"""Deduplicate redelivered order lines and merge corrections."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import join_lookups
from tillbook.operators.picks import max_row_per_key, max_row_per_key_chunked
from tillbook.schemas import ORDER_COLUMNS
from tillbook.session import fits_broadcast
from tillbook.storage.table import Table
from tillbook.storage.workspace import materialize

# Sort key that orders a line's corrections from oldest to newest.
CORRECTION_ORDER = ("changed_at", "change_id")


def deduplicate_order_lines(
    order_lines: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the latest record per row id and, separately, the lines with a null row id.

    ``deliveries`` counts how many times each row id was received.
    """
    spark = order_lines.sparkSession
    latest = Table(spark, f"{output_dir}/latest")
    quarantine = Table(spark, f"{output_dir}/without_row_id")
    keyed_lines = order_lines.where(F.isnotnull("row_id"))
    delivery_count = F.count("*").alias("deliveries")
    latest.replace(
        max_row_per_key_chunked(keyed_lines, "row_id", ["received_at"], delivery_count)
    )
    quarantine.replace(order_lines.where(F.isnull("row_id")))
    return latest.read(), quarantine.read()


def materialize_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per row id, materialized because every caller reads it twice."""
    return materialize(_get_latest_corrections(corrections), "corrections")


def combine_original_and_corrected(
    order_lines: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Union the original and corrected order lines so that they can be compared in one pass.

    ``given`` flags the original lines, and ``standing`` those that are current after corrections.
    """
    latest = materialize_latest_corrections(corrections)
    replaced_ids = latest.select("row_id", F.lit(True).alias("replaced"))
    originals = join_lookups(order_lines, {"row_id": replaced_ids}, "left").select(
        *ORDER_COLUMNS,
        F.lit(True).alias("given"),
        F.isnull("replaced").alias("standing"),
    )
    upserts = latest.where(~F.col("is_delete")).select(
        *ORDER_COLUMNS, F.lit(False), F.lit(True)
    )
    return originals.union(upserts)


def apply_corrections(order_lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the order lines after applying the latest update, insert or delete per row id."""
    return (
        combine_original_and_corrected(order_lines, corrections)
        .where("standing")
        .select(*ORDER_COLUMNS)
    )


class OrderTable:
    """An order line table that merges corrections idempotently and in any order.

    Each line stores the version of its correction, and a deleted line is kept as a tombstone, so a
    stale correction that arrives late has no effect. Lines are bucketed by row id range, and a
    merge rewrites only the affected buckets. Small batches can instead be appended to a pending
    table, which is merged on read and flushed to the main table once it is large enough.
    """

    ROWS_PER_BUCKET = 20_000_000
    IDS_PER_RUN = 50_000
    MIN_BUCKETS, MAX_BUCKETS = 8, 16_384
    # Pending corrections are flushed once they average this many per bucket.
    PENDING_PER_BUCKET = ROWS_PER_BUCKET // 20

    def __init__(self, spark: SparkSession, path: str):
        # Open the pending table first, so concurrently merged corrections are seen twice, not missed.
        self._pending = Table(spark, f"{path}/pending")
        self._table = Table(spark, path)

    @classmethod
    def create(cls, order_lines: DataFrame, path: str) -> "OrderTable":
        """Open the table at ``path``, seeding it from ``order_lines`` if missing."""
        spark = order_lines.sparkSession
        orders = cls(spark, path)
        if not orders._table.exists:
            target_buckets = math.ceil(order_lines.count() / cls.ROWS_PER_BUCKET)
            n_buckets = min(max(target_buckets, cls.MIN_BUCKETS), cls.MAX_BUCKETS)
            layout = {"buckets": n_buckets, "ids_per_run": cls.IDS_PER_RUN}
            orders._table = Table(spark, path, "bucket", layout)
            null_version = F.lit(None).cast(
                "struct<changed_at: timestamp_ntz, change_id: bigint>"
            )
            lines = order_lines.select(
                *ORDER_COLUMNS,
                F.lit(False).alias("is_delete"),
                null_version.alias("version"),
            )
            orders._table.replace(orders._in_buckets(lines).hint("rebalance", "bucket"))
        return orders

    def read(self) -> DataFrame:
        """Return the current lines; ``corrected`` flags those that come from a correction."""
        lines = self._table.read()
        if self._pending.pieces():
            lines = DataFrame.unionByName(
                *_resolve_changes(lines, self._changes(self._pending.read()))
            )
        active_lines = lines.where(~F.col("is_delete"))
        return active_lines.select(
            *ORDER_COLUMNS, F.isnotnull("version").alias("corrected")
        )

    def record(self, corrections: DataFrame) -> None:
        """Like ``merge``, but append to the pending table to defer the cost of bucket rewrites."""
        self._pending.append(_get_latest_corrections(corrections))
        self._pending.compact(combine=_get_latest_corrections)
        pending = self._pending.read()
        if (
            pending.count()
            >= self.PENDING_PER_BUCKET * self._table.properties["buckets"]
        ):
            # A failure between these two steps is safe, because the merge is idempotent.
            self.merge(pending)
            self._pending.replace(pending.limit(0))

    def merge(self, corrections: DataFrame) -> None:
        """Apply updates, inserts and deletes atomically."""
        changes = self._changes(corrections)
        buckets = {row.bucket for row in changes.select("bucket").distinct().collect()}
        if not buckets:
            return
        unchanged, newer_changes = _resolve_changes(self._table.read(buckets), changes)
        if fits_broadcast(changes.select("row_id", "version")):
            # A broadcast join keeps the stored lines partitioned, so only shuffle the changes.
            merged = unchanged.unionByName(newer_changes.hint("rebalance", "bucket"))
        else:
            merged = unchanged.unionByName(newer_changes).hint("rebalance", "bucket")
        self._table.replace(merged, buckets)

    def _changes(self, corrections: DataFrame) -> DataFrame:
        version = F.struct(*CORRECTION_ORDER).alias("version")
        latest = materialize_latest_corrections(corrections)
        return self._in_buckets(latest.select(*ORDER_COLUMNS, "is_delete", version))

    def _in_buckets(self, lines: DataFrame) -> DataFrame:
        layout = self._table.properties
        range_id = F.call_function("div", F.col("row_id"), F.lit(layout["ids_per_run"]))
        return lines.withColumn("bucket", F.pmod(range_id, F.lit(layout["buckets"])))


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    return max_row_per_key(corrections, ["row_id"], CORRECTION_ORDER)


def _resolve_changes(
    stored: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored lines that are not superseded, and the changes newer than their line."""
    version = F.col("version")
    other_version = F.col("rival")
    incoming_versions = changes.select("row_id", version.alias("rival"))
    stored_versions = stored.where(version.isNotNull()).select(
        "row_id", version.alias("rival")
    )
    existing = join_lookups(stored, {"row_id": incoming_versions}, "left")
    incoming = changes.join(stored_versions, "row_id", "left")
    return (
        existing.where(other_version.isNull() | (version >= other_version)).drop(
            "rival"
        ),
        incoming.where(other_version.isNull() | (version > other_version)).drop(
            "rival"
        ),
    )
