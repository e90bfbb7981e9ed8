"""Test that every job with a reference SQL query matches that query's result in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillbook.jobs import get_all_jobs
from tillbook.specs import get_spec_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_spec_sql(job)]
CASES = [(shop, name) for shop in ("sample", "odd") for name in JOBS_WITH_SQL]
CASES += [("empty", name) for name in JOBS]

# Plan the skewed "odd" dataset as if it were large: no automatic broadcasts or AQE coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, odd_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases in a thread pool, since one small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(shop: str, name: str) -> None:
        session = spark.newSession()
        if shop == "odd":
            for setting in LARGE_DATA_CONF.items():
                session.conf.set(*setting)
        if name in JOBS_WITH_SQL:
            assert_matches_sql(JOBS[name], session, data_dirs[shop])
        else:
            assert JOBS[name](session, data_dirs[shop]).collect() == []

    # Initialize PySpark's callback server now: its setup on first foreachBatch is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["shop"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_job_matches_reference_sql(comparisons, shop, name):
    comparisons[shop, name].result()
