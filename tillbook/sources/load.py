"""Load each file on an all-or-nothing basis and track the load status of every file.

A file's lines may be parsed by many tasks, and an error in any of them invalidates the whole file.
The parsed rows are therefore materialized once, and each file is validated from those rows.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import FILE_POSITION, join_lookups, with_file_position
from tillbook.sources.files import is_archive, is_hidden, list_folder
from tillbook.storage.workspace import materialize_durable, materialize

log = logging.getLogger(__name__)

# Maximum number of rejected files to log by name. The path of the full list is also logged.
_MAX_LOGGED_FILES = 100


@dataclass(frozen=True)
class LoadResult:
    """The result of loading the files at a location.

    ``sound`` holds all parsed rows of the valid files, with ``IsRecord`` marking the data records.
    ``empty`` holds the ``FileName`` of valid files that have no rows. ``refused`` holds the
    ``FileName`` and ``Reason`` of every rejected file.
    """

    sound: DataFrame
    empty: DataFrame
    refused: DataFrame

    def records(self) -> DataFrame:
        """Return the records of all valid files, with their ``FileName``."""
        return self.positioned_records().drop(FILE_POSITION)

    def positioned_records(self) -> DataFrame:
        """Return the records with the ``FILE_POSITION`` column used to salt joins."""
        return self.sound.where("IsRecord").drop("IsRecord")

    def files(self) -> DataFrame:
        """Return one row per file: ``FileName``, ``Loaded``, ``Records`` and ``Reason``."""
        valid_df = self.sound.unionByName(self.empty, allowMissingColumns=True)
        loaded_df = valid_df.groupBy("FileName").agg(
            F.lit(True).alias("Loaded"), F.count_if("IsRecord").alias("Records")
        )
        rejected_df = self.refused.withColumns(
            {"Loaded": F.lit(False), "Records": F.lit(0)}
        )
        return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def validate_files(
    parsed_df: DataFrame,
    location: str | None = None,
    may_be_empty: Column | bool = False,
) -> LoadResult:
    """Reject and log the files in which any parsed row has a ``Problem``.

    ``parsed_df`` has at least one row for each file that was read, with ``FileName``, ``Problem``,
    ``IsRecord`` and the format-specific columns. If it covers an entire ``location``, any files
    missing from it are hidden or empty. These are rejected, except for empty files allowed by
    ``may_be_empty``. The list of a location's rejected files is persisted beyond the run.
    """
    rows_df = materialize(parsed_df, "parsed-files")
    unread_df = rows_df.select("FileName", "Problem").limit(0)
    if location is not None and not is_archive(location):
        unread_df = unread_files(
            list_folder(rows_df.sparkSession, location), rows_df, F.lit(may_be_empty)
        )
    errors_df = (
        rows_df.select(unread_df.columns).union(unread_df).dropna(subset="Problem")
    )
    rejected_df = errors_df.groupBy("FileName").agg(F.min("Problem").alias("Reason"))
    rejected_df = materialize(rejected_df, "refused-files")
    if _log_rejected_files(rejected_df) and location is not None:
        rejected_df, report_path = materialize_durable(rejected_df, "refused-files")
        log.warning("all files refused from %s are listed in %s", location, report_path)
    valid_df = join_lookups(
        with_file_position(rows_df), {"FileName": rejected_df}, "left_anti"
    )
    return LoadResult(
        valid_df.drop("Problem"),
        unread_df.where("Problem IS NULL").drop("Problem"),
        rejected_df,
    )


def unread_files(
    listed_df: DataFrame, scanned_df: DataFrame, may_be_empty: Column
) -> DataFrame:
    """Return the ``FileName`` and any ``Problem`` of listed files missing from ``scanned_df``."""
    unread_df = listed_df.join(
        scanned_df.select("FileName").distinct(), "FileName", "left_anti"
    )
    error = F.when(
        is_hidden(F.col("FileName")), "the name marks the file as hidden or unfinished"
    ).when(~may_be_empty, "the file is empty")
    return materialize(unread_df, "unread-files").withColumn("Problem", error)


def _log_rejected_files(rejected_df: DataFrame) -> bool:
    """Log up to ``_MAX_LOGGED_FILES`` rejected files and return whether there are any."""
    examples = rejected_df.orderBy("FileName").take(_MAX_LOGGED_FILES)
    for name, reason in examples:
        log.warning("refused %s: %s", name, reason)
    return bool(examples)
