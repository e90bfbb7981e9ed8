"""Test atomic tables, running totals and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tillbook.session import run_concurrently
from tillbook.storage.filesystem import Folder
from tillbook.storage.fingerprints import fingerprint
from tillbook.storage.table import Table
from tillbook.storage.totals import RunningTotals
from tillbook.storage.workspace import materialize, scratch_scope, get_shared_folder


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "year int, amount bigint"
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path), partition_by="year")


def test_replace_overwrites_only_target_partitions(open_table, rows):
    open_table().append(rows((None, 1), (2020, 2), (2021, 3), (2021, 4)))
    segments_2020 = open_table().pieces([2020])
    open_table().replace(rows((2021, 5)), [2021, None])
    assert sorted_rows(open_table().read()) == [(2020, 2), (2021, 5)]
    assert open_table().pieces([2020]) == segments_2020
    assert open_table().read([None]).collect() == []


def test_replace_rejects_rows_outside_target_partitions(open_table, rows):
    with pytest.raises(ValueError, match="2020"):
        open_table().replace(rows((2020, 1)), [2021])
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_failed_write_leaves_table_unchanged(open_table, rows):
    open_table().append(rows((2020, 1)))
    failing_df = rows((2020, 5), (2021, 0)).withColumn(
        "amount", F.expr("10 div amount")
    )
    with pytest.raises(PySparkException):
        open_table().replace(failing_df)
    assert sorted_rows(open_table().read()) == [(2020, 1)]


def test_snapshot_remains_readable_until_expired(open_table, rows):
    open_table().append(rows((2020, 1)))
    snapshot_df = open_table().read()
    assert open_table().unused_folders() == []
    open_table().replace(rows((2020, 2)))
    assert sorted_rows(snapshot_df) == [(2020, 1)]
    (unused_dir,) = open_table().unused_folders()
    assert all(unused_dir in file for file in snapshot_df.inputFiles())


def test_conflicting_concurrent_write_is_rejected(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows((2020, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((2020, 2)))
    assert sorted_rows(open_table().read()) == [(2020, 1)]


def test_batch_appends_are_idempotent_in_any_order(open_table, rows):
    for batch in 4, 5, 1, 5, 4, 2, 1:
        open_table().append(rows((2020, batch)), batch)
    assert [amount for _, amount in sorted_rows(open_table().read())] == [1, 2, 4, 5]
    assert not open_table().has_batch(3)


def test_table_compacts_appends_and_opens_without_directory_listing(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    for num_appends in range(1, 8):
        table = Table(spark, str(tmp_path))
        table.append(rows((2020, num_appends)))
        table.compact(at=2)
        assert len(table.pieces()) == num_appends.bit_count()
    assert sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (2020, n) for n in range(1, 8)
    ]


def test_fingerprint_depends_on_content_but_not_row_order(rows):
    original = fingerprint(rows((1, None), (2, 3)))
    assert fingerprint(rows((2, 3), (1, None))) == original
    changed_dfs = (
        rows((None, 1), (2, 3)),
        rows((1, None), (2, 3), (2, 3), (2, 3)),
        rows(),
    )
    assert original not in map(fingerprint, changed_dfs)


def test_running_totals_stay_correct_and_compacted(open_table, rows):
    def open_totals() -> RunningTotals:
        return RunningTotals(open_table(), ["year"], {"amount": F.sum}, merge_at=2)

    open_totals().add(rows((2019, 100)), 0)
    segments_2019 = open_table().pieces([2019])
    for batch in range(1, 8):
        open_totals().add(rows((None, 1), (2020, 2)), batch)
        assert sorted_rows(open_totals().read()) == [
            (None, batch),
            (2019, 100),
            (2020, 2 * batch),
        ]
        assert len(open_table().pieces([2020])) == batch.bit_count()
    open_totals().fold()
    assert sorted_rows(open_table().read()) == [(None, 7), (2019, 100), (2020, 14)]
    assert open_table().pieces([2019]) == segments_2019


def test_scratch_scope_cleans_up_only_data_created_in_scope(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "kept")
    dirs_before = set(shared_dir.glob("*/*"))
    with scratch_scope():
        run_concurrently(
            spark, lambda size: materialize(spark.range(size), "scratch"), [1, 2]
        )
        assert len(set(shared_dir.glob("*/*")) - dirs_before) == 2
    assert set(shared_dir.glob("*/*")) == dirs_before
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_shared_folder(session) == "hdfs:///work"
