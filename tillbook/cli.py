"""Command-line interface for the profit report and the other jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import InvalidQuery, run_query
from tillbook.jobs import get_all_jobs
from tillbook.plans.checks import noting_failures
from tillbook.plans.job import reset, run_job
from tillbook.plans.publish import publish, reconcile_published_totals
from tillbook.plans.reports import PREVIEW_ROWS, table_name
from tillbook.plans.stages import STAGES
from tillbook.session import session_builder
from tillbook.storage.fingerprints import fingerprint
from tillbook.storage.table import Table
from tillbook.storage.workspace import scratch_scope

log = logging.getLogger(__name__)

EXIT_CHECK_FAILED = 1
EXIT_INVALID_QUERY = 2

_PARSERS = {int: int, int | None: int, date: date.fromisoformat}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail profit reporting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_report_options(
        subparsers.add_parser("report", help="turn source files into profit reports")
    )
    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of delivered tables"
    )
    add_jobs(run_parser, get_all_jobs().values())
    options = parser.parse_args(argv)
    if options.command is _report and options.publish and options.edition is None:
        parser.error("--publish needs an --edition")
    return options


def add_jobs(
    parser: argparse.ArgumentParser, jobs: Iterable[Callable[..., DataFrame]]
) -> None:
    """Register each ``(spark, data_dir, ...)`` job function as a subcommand of the same name."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        _add_job_options(job_parser, job)


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the command, clean up its intermediate files and return the exit code."""
    with scratch_scope():
        try:
            return options.command(spark, options)
        except InvalidQuery as error:
            log.error("the query is not valid: %s", error)
            return EXIT_INVALID_QUERY


def main(argv: Sequence[str] | None = None) -> int:
    """Entry point of the ``tillbook`` command."""
    return run_in_new_session(parse_arguments(argv))


def run_in_new_session(options: argparse.Namespace) -> int:
    """Configure logging, start a Spark session and run the command."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with session_builder().getOrCreate() as spark:
        return run(spark, options)


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.epilog = (
        "A location is a file, a folder of files, or a Parquet archive of files."
    )
    parser.add_argument(
        "--orders", required=True, metavar="LOCATION", help="JSON or JSON Lines"
    )
    parser.add_argument(
        "--customers", required=True, metavar="LOCATION", help="XLSX workbooks"
    )
    parser.add_argument(
        "--products", required=True, metavar="LOCATION", help="CSV with headers"
    )
    parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="rows to show of each table"
    )
    parser.add_argument(
        "--stages", action="store_true", help="also show the seven stage tables"
    )
    parser.add_argument(
        "--sql", metavar="QUERY", help="also answer a query over the stage tables"
    )
    parser.add_argument(
        "--infer-types", action="store_true", help="type the further raw columns"
    )
    parser.add_argument(
        "--counted", action="store_true", help="for ids that repeat very often"
    )
    parser.add_argument(
        "--drop-stored",
        action="store_true",
        help="drop catalog entries that have a stage's name",
    )
    parser.add_argument(
        "--refused", metavar="FOLDER", help="store the refused files' table there"
    )
    parser.add_argument(
        "--publish", metavar="FOLDER", help="store the tables and reports there"
    )
    parser.add_argument(
        "--edition",
        type=int,
        help="number of this publication; repeat it to resume a stopped one",
    )
    parser.set_defaults(command=_report)


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the options common to all jobs, plus a flag for each job-specific parameter."""
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="rows to show otherwise"
    )
    job_params = list(inspect.signature(job).parameters.values())[2:]
    for param in job_params:
        flag = f"--{param.name.replace('_', '-')}"
        default = param.default
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = _PARSERS.get(param.annotation, str)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
    parser.set_defaults(
        command=_run_job, job=job, own=[param.name for param in job_params]
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.drop_stored:
        reset(spark, stored=True)
    input_paths = options.orders, options.customers, options.products
    result = run_job(
        spark, *input_paths, infer_types=options.infer_types, counted=options.counted
    )
    if options.refused:
        rejected_files_df = result.files.where("NOT Loaded").select(
            "Source", "FileName", "Reason"
        )
        Table(spark, options.refused).replace(rejected_files_df)
    previews = {stage: spark.table(stage) for stage in STAGES} if options.stages else {}
    previews |= {
        table_name(name): report_df for name, report_df in result.reports().items()
    }
    if options.sql:
        previews["query"] = run_query(spark, options.sql)
    if options.publish and result.passed:
        input_tables = "raw_orders", "enriched_customers", "enriched_products"
        source_fingerprint = fingerprint(*map(spark.table, input_tables))
        publish(
            spark.table("enriched_orders"),
            options.publish,
            source_fingerprint,
            options.edition,
        )
        previews["published"] = reconcile_published_totals(
            spark, options.publish
        ).orderBy("Year")
    for title, df in previews.items():
        print(title)
        df.show(options.rows)
    return 0 if result.passed else EXIT_CHECK_FAILED


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    job_kwargs = {name: getattr(options, name) for name in options.own}
    with noting_failures() as failed_checks:
        result_df = options.job(spark, options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output, mode="errorifexists")
    else:
        result_df.show(options.rows)
    return EXIT_CHECK_FAILED if failed_checks else 0
