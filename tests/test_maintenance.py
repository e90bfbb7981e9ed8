"""Tests that stored tables stay correct after replays, out-of-order changes and interruptions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, sorted_rows
from tests.shops import correction, customer, append_rows, line, product, write_shop
from tillbook.maintenance import queries
from tillbook.maintenance.aggregate import IncrementalAggregate
from tillbook.maintenance.orders import OrderTable, deduplicate_order_lines
from tillbook.sources.delivered import SourceCatalog
from tillbook.storage.table import Table


def test_lines_with_null_row_id_are_quarantined(spark, odd_dir, tmp_path):
    lines_df = SourceCatalog(spark, odd_dir).read("order_lines")
    _, quarantined_df = deduplicate_order_lines(lines_df, str(tmp_path))
    assert (
        sorted_rows(quarantined_df)
        == sorted_rows(lines_df.where(F.isnull("row_id")))
        != []
    )


@pytest.mark.parametrize("repeats", [1, 400_000])
def test_deduplication_bounds_rows_per_task_with_one_shuffle_partition(
    spark, tmp_path, repeats
):
    session, num_rows = spark.newSession(), 1_200_000
    session.conf.set("spark.sql.shuffle.partitions", "1")
    row_id = F.when(F.col("id") < repeats, 0).otherwise(F.col("id"))
    lines_df = (
        session.range(num_rows).select(row_id, "id").toDF("row_id", "received_at")
    )
    latest_df, _ = deduplicate_order_lines(lines_df, str(tmp_path))
    assert sorted_rows(latest_df.where("row_id = 0 OR deliveries > 1")) == [
        (0, repeats - 1, repeats)
    ]
    rows_per_task = [
        n for _, n in latest_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == num_rows - repeats + 1
    assert max(rows_per_task) <= 500_000


@pytest.mark.parametrize(
    "job",
    [
        queries.merge_order_corrections,
        queries.merge_customer_updates,
        queries.incremental_profit_refresh,
        queries.backfill_profit_year,
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job, spark, odd_dir, target=str(tmp_path))


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    next_bucket_row_id = OrderTable.IDS_PER_RUN
    lines = [line(1), line(1), line(next_bucket_row_id)]
    changes = [correction(1, 1, day=1, profit=9.0)]
    data_dir = write_shop(tmp_path, order_lines=lines, order_corrections=changes)
    target = str(tmp_path / "orders")
    OrderTable.create(SourceCatalog(spark, data_dir).read("order_lines"), target)
    before = set(Table(spark, target).pieces())
    merged_df = queries.merge_order_corrections(spark, data_dir, target)
    assert sorted_rows(merged_df.select("row_id", "profit")) == [
        (1, 9.0),
        (next_bucket_row_id, 1.0),
    ]
    assert [
        piece.partition for piece in before & set(Table(spark, target).pieces())
    ] == [1]


def test_recorded_corrections_defer_rewrites_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    row_ids = range(0, 8 * OrderTable.IDS_PER_RUN, OrderTable.IDS_PER_RUN)
    catalog = SourceCatalog(
        spark, write_shop(tmp_path, order_lines=list(map(line, row_ids)))
    )
    target = str(tmp_path / "orders")
    orders = OrderTable.create(catalog.read("order_lines"), target)
    before = Table(spark, target).pieces()

    def record_corrections(changes: list[dict]) -> list[float]:
        append_rows(catalog.folder, "order_corrections", changes)
        orders.record(catalog.read("order_corrections"))
        return [
            profit
            for _, profit in sorted_rows(
                OrderTable(spark, target).read()["row_id", "profit"]
            )
        ]

    assert (
        record_corrections([correction(n, n, day=2, profit=9.0) for n in row_ids])
        == [9.0] * 8
    )
    assert Table(spark, target).pieces() == before
    monkeypatch.setattr(OrderTable, "PENDING_PER_BUCKET", 2)
    assert record_corrections([correction(1, 0, day=3, is_delete=True)]) == [9.0] * 7
    assert Table(spark, f"{target}/pending").read().isEmpty()
    assert record_corrections([correction(2, 0, day=1)]) == [9.0] * 7


@pytest.mark.parametrize(
    ("table", "row", "is_rebuilt"),
    [
        ("order_lines", line(2, profit=100.0, received_at=datetime(2023, 9, 1)), False),
        ("order_lines", line(2, profit=100.0, received_at=datetime(2024, 1, 1)), False),
        ("order_lines", line(2, profit=100.0, received_at=datetime(2023, 1, 1)), True),
        ("customer_rows", customer("C1", "Eve"), True),
    ],
    ids=[
        "later in the year",
        "in a new year",
        "in a covered period",
        "another customer row",
    ],
)
def test_incremental_refresh_after_append_matches_full_rebuild(
    spark, tmp_path, caplog, table, row, is_rebuilt
):
    dims = {
        "customer_rows": [customer("C1", "Ann")],
        "product_rows": [product("P1", "A", "a")],
    }
    data_dir = write_shop(tmp_path, order_lines=[line()], **dims)
    target = f"{tmp_path}/target"
    queries.incremental_profit_refresh(spark, data_dir, target)
    append_rows(data_dir, table, [row])
    assert_matches_sql(
        queries.incremental_profit_refresh, spark, data_dir, target=target
    )
    assert ("rebuilding" in caplog.text) == is_rebuilt


def test_interrupted_refresh_resumes_from_first_unapplied_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    attempted_batches = []
    original_apply = IncrementalAggregate.apply

    def fail_on_third_call(self, batch, *args):
        attempted_batches.append(batch)
        if len(attempted_batches) == 3:
            raise InterruptedError
        original_apply(self, batch, *args)

    monkeypatch.setattr(IncrementalAggregate, "apply", fail_on_third_call)
    with pytest.raises(InterruptedError):
        queries.incremental_profit_refresh(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        queries.incremental_profit_refresh, spark, odd_dir, target=str(tmp_path)
    )
    assert attempted_batches == [2021, 2022, 2023, 2023, 2024]


def test_backfill_overwrites_one_year_and_drops_stale_groups(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        order_lines=[
            line(year, order_date=f"1/1/{year}") for year in (2021, 2022, 2023)
        ],
        customer_rows=[customer("C1", "Ann")],
        product_rows=[product("P1", "Home", "Lamps")],
    )
    target = str(tmp_path / "aggregate")

    def backfill(year: int) -> list[tuple]:
        result_df = queries.backfill_profit_year(spark, data_dir, target, year)
        return sorted_rows(result_df.select("Year", "TotalProfit"))

    assert backfill(2023) == [(2021, 1.0), (2022, 1.0), (2023, 1.0)]
    partition_2023 = Table(spark, target).pieces([2023])
    append_rows(
        data_dir,
        "order_corrections",
        [correction(1, 2022, day=1, order_date="1/1/2021")],
    )
    assert backfill(2021) == [(2021, 2.0), (2022, 1.0), (2023, 1.0)]
    assert backfill(2022) == [(2021, 2.0), (2023, 1.0)]
    assert Table(spark, target).pieces([2023]) == partition_2023


def test_customer_scd2_history_and_segment_as_of_order_date(spark, tmp_path):
    midnight = datetime(2023, 3, 2)
    noon = datetime(2023, 3, 4, 12)
    changes = [
        (1, datetime(2023, 3, 1), "Private"),  # No-op update
        (3, midnight, "Enterprise"),
        (2, midnight, "Overruled"),
        (4, noon, None),
    ]
    data_dir = write_shop(
        tmp_path,
        customer_rows=[customer("C1", "Ann")],
        customer_updates=[
            customer(
                "C1", "Ann", update_id=update_id, changed_at=changed_at, segment=segment
            )
            for update_id, changed_at, segment in changes
        ],
        order_lines=[
            line(order_date=f"{day}/3/2023", profit=10.0**day) for day in (1, 2, 4, 5)
        ],
    )
    history_df = queries.customer_history(spark, data_dir)
    assert sorted_rows(
        history_df.select("Version", "Segment", "ValidFrom", "ValidTo")
    ) == [
        (1, "Private", None, midnight),
        (2, "Enterprise", midnight, noon),
        (3, None, noon, None),
    ]
    assert sorted_rows(queries.profit_by_segment_as_of_order(spark, data_dir)) == [
        (2023, None, 1, 100_000.0),
        (2023, "Enterprise", 2, 10_100.0),
        (2023, "Private", 1, 10.0),
    ]
