"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import sorted_rows
from tests.files import as_folder, to_order_record, sum_profits, read_records
from tests.shops import correction, customer, append_rows, line, product, write_shop
from tillbook.sources.delivered import SourceCatalog
from tillbook.streaming import queries, tables, totals
from tillbook.streaming.job import (
    FILE_STREAM_OPTIONS,
    read_table_stream,
    read_order_file_stream,
)

JOBS = {
    queries.stream_enriched_orders: tables.EnrichedOrderFeed,
    queries.stream_dedup_order_lines: tables.DeduplicatedOrderFeed,
    queries.stream_corrections_upsert: tables.CorrectionFeed,
    queries.stream_profit_aggregate: totals.LiveProfitAggregate,
    queries.stream_daily_profit_late_lines: totals.DailyProfit,
    queries.stream_sliding_profit: totals.SlidingWindowProfit,
    queries.stream_customer_sessions: totals.CustomerSessions,
}


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setitem(FILE_STREAM_OPTIONS, "maxFilesPerTrigger", "1")


@pytest.fixture
def stop_once(monkeypatch):
    """Make a job fail once, after a batch is written but before Spark commits its checkpoint."""

    def inject_failure(job_class: type, at_batch: int) -> None:
        original_store = job_class.store
        pending_failures = {at_batch}

        def store_then_fail(self, batch_df, batch_id):
            original_store(self, batch_df, batch_id)
            if batch_id in pending_failures:
                pending_failures.clear()
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(job_class, "store", store_then_fail)

    return inject_failure


def test_order_files_are_ingested_exactly_once_across_restarts(
    spark, tmp_path, stop_once
):
    record = json.dumps(to_order_record(line(price="7%")))

    def ingest_files(files: dict[str, str]) -> tables.OrderFileIngest:
        job = tables.OrderFileIngest(spark, f"{tmp_path}/target")
        job.catch_up(read_order_file_stream(spark, as_folder(tmp_path, "inbox", files)))
        return job

    stop_once(tables.OrderFileIngest, at_batch=1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        # The second file is deliberately truncated.
        ingest_files({"a.json": f"[{record}]", "b.jsonl": f"{record}\n{record[:-1]}"})
    job = ingest_files({"c.jsonl": f"{record}\n{record}"})
    ingested_df = job.read().select("FileName", "Price")
    assert sorted_rows(ingested_df) == [
        ("a.json", 7.0),
        ("c.jsonl", 7.0),
        ("c.jsonl", 7.0),
    ]
    assert sorted_rows(job.quarantine.read().select("FileName")) == [("b.jsonl",)]


def test_empty_and_hidden_order_files_are_quarantined_once(spark, tmp_path):
    files = {
        "a.json": "[{}]",
        "empty.json": "",
        "empty.jsonl": "",
        "_hidden.json": "[{}]",
    }
    input_dir = as_folder(tmp_path, "inbox", files)
    for _ in range(2):
        job = tables.OrderFileIngest(spark, f"{tmp_path}/target")
        assert job.take_in(input_dir).count() == 1
    assert sorted_rows(job.quarantine.read().select("FileName")) == [
        ("_hidden.json",),
        ("empty.json",),
    ]


def test_sample_order_file_ingest_matches_reference_totals(spark, sample_dir):
    groups = defaultdict(list)
    for record in read_records(sample_dir, "order_files"):
        order_date = record["Order Date"]
        groups[record["FileName"], order_date and order_date.year].append(record)
    result = queries.stream_order_file_ingest(spark, sample_dir).collect()
    assert sorted_rows(row[:2] for row in result) == sorted_rows(groups)
    for file_name, year, count, price_total, profit in result:
        records = groups[file_name, year]
        prices = [record["Price"] for record in records if record["Price"] is not None]
        assert count == len(records)
        assert price_total == (pytest.approx(sum(prices)) if prices else None)
        assert profit == sum_profits([record["Profit"] for record in records])


def test_stale_corrections_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, tmp_path
):
    newer = [
        correction(3, 1, day=9, profit=50.0),
        correction(4, 2, day=9, is_delete=True),
    ]
    older = [
        correction(5, 1, day=8, is_delete=True),
        correction(1, 2, day=9, profit=7.0),
    ]
    data_dir = write_shop(tmp_path, order_lines=[line(1), line(2), line(None)])
    for corrections in newer, older:
        append_rows(data_dir, "order_corrections", corrections)
        result_df = queries.stream_corrections_upsert(
            spark, data_dir, f"{tmp_path}/target"
        )
        assert sorted_rows(result_df) == [(2023, 2, 1, 51.0)]


def test_late_lines_are_stored_unchanged(spark, tmp_path):
    cutoff = datetime(2023, 3, 9)
    on_time = line(1, received_at=cutoff - timedelta.resolution)
    late = line(2, received_at=cutoff)
    sources = SourceCatalog(spark, write_shop(tmp_path, order_lines=[on_time, late]))
    job = totals.DailyProfit(spark, f"{tmp_path}/target")
    job.catch_up(read_table_stream(sources, "order_lines"))
    assert [row.asDict() for row in job.late_lines.read().collect()] == [late]


def test_late_line_merges_two_sessions(spark, tmp_path):
    middle = datetime(2023, 12, 31, 23, 50)
    gap = timedelta(minutes=30)
    first, last = middle - gap, middle + gap
    data_dir = write_shop(
        tmp_path, order_lines=[line(received_at=first), line(received_at=last)]
    )
    target_dir = f"{tmp_path}/target"
    assert queries.stream_customer_sessions(spark, data_dir, target_dir).count() == 2
    append_rows(data_dir, "order_lines", [line(received_at=middle)])
    sessions_df = queries.stream_customer_sessions(spark, data_dir, target_dir)
    assert sorted_rows(sessions_df) == [("C1", first, last, 3, 3.0)]


def test_aggregate_is_queryable_while_stream_is_running(spark, tmp_path):
    dimensions = {
        "customer_rows": [customer("C1", "Ann")],
        "product_rows": [product("P1", "A", "a")],
    }
    sources = SourceCatalog(spark, write_shop(tmp_path, **dimensions))
    job = totals.LiveProfitAggregate(
        sources.customers(), sources.products(), f"{tmp_path}/target"
    )
    query = job.start(
        read_table_stream(sources, "order_lines"), every="100 milliseconds"
    )
    try:
        for expected in 1.0, 2.0:
            append_rows(sources.folder, "order_lines", [line()])
            query.processAllAvailable()
            aggregate_df = spark.sql("SELECT TotalProfit FROM live_profit_aggregate")
            assert sorted_rows(aggregate_df) == [(expected,)]
    finally:
        query.stop()
