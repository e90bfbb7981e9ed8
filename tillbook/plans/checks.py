"""Acceptance checks and row counts for the session's stage tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.catalog import is_registered, get_query_error
from tillbook.plans.reports import (
    REPORTS,
    report_totals,
    build_combined_reports,
    table_name,
)
from tillbook.plans.stages import STAGES

log = logging.getLogger(__name__)


class Check(NamedTuple):
    """The result of a single check."""

    name: str
    subject: str
    passed: bool


_failures: ContextVar[list[Check]] = ContextVar("failures")


def run_checks(spark: SparkSession) -> list[Check]:
    """Check that each stage exists, the aggregate can be queried and no report is empty.

    Checks run against the live catalog, and a failure does not stop the remaining checks. A
    persistent table with the same name as a stage does not count as that stage.
    """
    return [
        *(Check("exists", stage, is_registered(spark, stage)) for stage in STAGES),
        check_queryable(spark, "profit_aggregate"),
        *(check_not_empty(spark, report) for report in REPORTS),
    ]


def check_queryable(spark: SparkSession, table: str) -> Check:
    """Check that the table is registered and that ``SELECT *`` on it is a valid query."""
    passed = is_registered(spark, table) and not get_query_error(
        spark, "SELECT * FROM IDENTIFIER(:table)", {"table": table}
    )
    return Check("queryable", table, passed)


def check_not_empty(spark: SparkSession, report: str) -> Check:
    """Check that a report is not empty. Spark stops at the first row without computing totals."""
    try:
        passed = is_registered(spark, "profit_aggregate") and not (
            report_totals(spark.table("profit_aggregate"), report).isEmpty()
        )
    except PySparkException as error:
        log.warning("%s cannot be computed: %s", table_name(report), error)
        passed = False
    return Check("not_empty", table_name(report), passed)


def log_failures(*checks: Check) -> None:
    """Log a warning for each failed check. The caller decides whether failures are fatal."""
    for check in checks:
        if not check.passed:
            log.warning("check %s failed for %s", check.name, check.subject)
            _failures.get([]).append(check)


@contextmanager
def noting_failures() -> Iterator[list[Check]]:
    """Yield a list that collects every failed check logged within the context."""
    token = _failures.set(failures := [])
    try:
        yield failures
    finally:
        _failures.reset(token)


def count_stage_rows(aggregate: DataFrame) -> DataFrame:
    """Return ``Stage`` and ``RowCount`` per stage and report, to trace row loss and join fan-out.

    Counts from the enriched orders onward are computed in a single pass over ``aggregate``, the
    DataFrame returned by ``build_aggregate``.
    """
    *input_stages, enriched_stage, aggregate_stage = STAGES
    spark = aggregate.sparkSession
    reports = build_combined_reports(
        aggregate, F.sum("Lines").alias("Lines"), F.count("*").alias("Groups")
    )
    is_year_report = F.col("Report") == "year"
    derived_counts = reports.agg(
        F.sum(F.when(is_year_report, F.col("Lines"))).alias(enriched_stage),
        F.sum(F.when(is_year_report, F.col("Groups"))).alias(aggregate_stage),
        *(
            F.count_if(F.col("Report") == report).alias(table_name(report))
            for report in REPORTS
        ),
    ).fillna(0)
    counts = [
        *(spark.table(stage).agg(F.count("*").alias(stage)) for stage in input_stages),
        derived_counts,
    ]
    return reduce(
        DataFrame.union, (df.unpivot([], None, "Stage", "RowCount") for df in counts)
    )
