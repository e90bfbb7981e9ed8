"""Distributed readers for source file contents.

A *location* is a single file, a directory of files, or an *archive*: a Parquet table, named
``*.parquet``, that holds one unparsed file per row (``file_name`` with ``file_text`` or
``file_bytes``). Archives avoid the small files problem when storing millions of files. Each reader
returns the same columns for all three location types.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillbook.operators.joins import join_lookups
from tillbook.session import estimate_size_bytes, estimate_num_partitions
from tillbook.storage.filesystem import Folder
from tillbook.storage.workspace import materialize

# Archived files above this size are split and repartitioned rather than parsed in the scan task.
LARGE_FILE_BYTES = 16 * 1024 * 1024
PARTS_PER_DEAL = 4096

# Spark's minimum input split size. A single split can still hold thousands of archived files.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

_TEXT_ARCHIVE_SCHEMA = "file_name string, file_text string"
_BINARY_ARCHIVE_SCHEMA = "file_name string, file_bytes binary"


def is_archive(location: str) -> bool:
    """Return whether the location is a Parquet table of files."""
    return location.rstrip("/").endswith(".parquet")


def as_stream_path(location: str) -> str:
    """Return a glob matching only this location, since streaming sources reject plain file paths."""
    parent, separator, name = location.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def read_bytes(spark: SparkSession, location: str) -> DataFrame:
    """Read each file as one row of ``FileName`` and ``Bytes``."""
    if not is_archive(location):
        content = F.col("content").alias("Bytes")
        return _read_binary_files(spark, location).select(
            _relative_file_path(spark, location), content
        )
    files = (
        spark.read.schema(_BINARY_ARCHIVE_SCHEMA)
        .parquet(location)
        .toDF("FileName", "Bytes")
    )
    if _underutilizes_cores(files):
        return files.repartition(estimate_num_partitions(files), "FileName")
    return files


def read_texts(
    spark: SparkSession,
    location: str,
    line_suffix: str,
    stream_options: dict | None = None,
) -> DataFrame:
    """Read ``FileName`` and ``Text``: one row per line for ``*<line_suffix>`` files, else per file.

    Large line-delimited files are split across tasks. With ``stream_options``, the result is a
    streaming DataFrame in which each file arrives within a single micro-batch.
    """

    def create_reader() -> DataFrameReader | DataStreamReader:
        return (
            spark.read
            if stream_options is None
            else spark.readStream.options(**stream_options)
        )

    def unpack(files: DataFrame) -> DataFrame:
        is_line_delimited = F.col("FileName").endswith(line_suffix)
        parts = F.when(is_line_delimited, F.split("Text", "\n")).otherwise(
            F.array("Text")
        )
        return files.select("FileName", F.posexplode(parts).alias("Position", "Text"))

    path = location if stream_options is None else as_stream_path(location)
    if is_archive(location):
        return _unpack_files(_read_text_archive(create_reader(), path), unpack).drop(
            "Position"
        )
    is_line_delimited = F.col("_metadata.file_name").endswith(line_suffix)
    columns = _relative_file_path(spark, location), F.col("value").alias("Text")
    lines = (
        create_reader()
        .text(path, lineSep="\n", recursiveFileLookup=True)
        .where(is_line_delimited)
    )
    whole_files = (
        create_reader()
        .text(path, wholetext=True, recursiveFileLookup=True)
        .where(~is_line_delimited)
    )
    return lines.select(*columns).union(whole_files.select(*columns))


def read_lines_with_header(
    spark: SparkSession, location: str, parse_header: Callable[[Column], Column]
) -> DataFrame:
    """Read one row per line: ``FileName``, ``Header`` and ``Line`` (null for the header line).

    ``Header`` is computed once per file by applying ``parse_header`` to its first line.
    """

    def unpack(files: DataFrame) -> DataFrame:
        with_header = files.withColumn(
            "Header", parse_header(F.substring_index("Text", "\n", 1))
        )
        lines = F.posexplode(F.split("Text", "\n")).alias("Position", "Line")
        return with_header.select(
            "FileName", "Header", F.lit(0).alias("FirstPosition"), lines
        )

    if is_archive(location):
        lines = _unpack_files(_read_text_archive(spark.read, location), unpack)
    else:
        lines = _read_folder_lines_with_header(spark, location, parse_header)
    data_line = F.when(F.col("Position") != F.col("FirstPosition"), F.col("Line"))
    return lines.select("FileName", "Header", data_line.alias("Line"))


def list_folder(spark: SparkSession, location: str) -> DataFrame:
    """List the ``FileName`` of every file, including empty and hidden files that scans skip."""
    folder = Folder(spark, location)
    path = F.col("path")
    root = folder.qualified_path().rstrip("/") + "/"
    relative_path = F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1)))
    name = relative_path.otherwise(F.substring_index(path, "/", -1))
    return folder.file_paths().select(name.alias("FileName"))


def list_readable_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``FileName`` of each file that a scan of the directory would read."""
    return _read_binary_files(spark, location).select(
        _relative_file_path(spark, location)
    )


def is_hidden(file_name: Column) -> Column:
    """Return whether Spark's directory scans treat a file as hidden or still being copied."""
    return file_name.rlike(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$")


def _read_text_archive(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    return reader.schema(_TEXT_ARCHIVE_SCHEMA).parquet(path).toDF("FileName", "Text")


def _unpack_files(
    files: DataFrame, unpack: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split files with ``unpack`` into parts with a ``Position``, balanced across partitions.

    Only parts of large files are shuffled, unless the whole input is too small to use all cores.
    """

    def repartition_parts(parts: DataFrame) -> DataFrame:
        chunk_id = F.floor(F.col("Position") / PARTS_PER_DEAL)
        return parts.repartition(estimate_num_partitions(files), "FileName", chunk_id)

    if _underutilizes_cores(files):
        return repartition_parts(unpack(files))
    is_large = F.octet_length("Text") > LARGE_FILE_BYTES
    return unpack(files.where(~is_large)).union(
        repartition_parts(unpack(files.where(is_large)))
    )


def _underutilizes_cores(files: DataFrame) -> bool:
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(files) < num_cores * MIN_SPLIT_BYTES


def _read_folder_lines_with_header(
    spark: SparkSession, location: str, parse_header: Callable[[Column], Column]
) -> DataFrame:
    # A large file is split across tasks, and only one sees the header. Positions are not stable
    # across scans, so materialize them before comparing.
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("id")
    )
    raw_lines = spark.read.text(
        location, lineSep="\n", recursiveFileLookup=True
    ).select(
        _relative_file_path(spark, location),
        position.alias("Position"),
        F.col("value").alias("Line"),
    )
    lines = materialize(raw_lines, "lines")
    headers = (
        lines.where(F.col("Position.file_block_start") == 0)
        .groupBy("FileName")
        .agg(
            F.min("Position").alias("FirstPosition"),
            F.min_by("Line", "Position").alias("FirstLine"),
        )
        .select(
            "FileName",
            "FirstPosition",
            parse_header(F.col("FirstLine")).alias("Header"),
        )
    )
    return join_lookups(lines, {"FileName": materialize(headers, "headers")})


def _read_binary_files(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )


def _relative_file_path(spark: SparkSession, location: str) -> Column:
    """Return the path relative to ``location``, to distinguish same-named files in subdirectories."""
    url_col = "_metadata.file_path"
    root = Folder(spark, location).url_path().rstrip("/") + "/"
    start = F.instr(url_col, root)
    encoded_path = F.when(start > 0, F.substr(url_col, start + len(root))).otherwise(
        F.substring_index(url_col, "/", -1)
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "FileName"
    )
