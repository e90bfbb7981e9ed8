"""Shared streaming infrastructure: file sources, checkpointing and micro-batch handling."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.schemas import SOURCE_SCHEMAS
from tillbook.sources.delivered import SourceCatalog
from tillbook.sources.files import as_stream_path, read_texts
from tillbook.sources.orders_json import JSON_LINES_SUFFIX
from tillbook.storage.workspace import scratch_scope

# Process a backlog in bounded micro-batches, and never skip a new file because of its age.
FILE_STREAM_OPTIONS = {"maxFilesPerTrigger": "1000", "maxFileAge": "36500d"}


def read_table_stream(catalog: SourceCatalog, table: str) -> DataFrame:
    """Read a source table as a Parquet file stream."""
    reader = catalog.spark.readStream.schema(SOURCE_SCHEMAS[table]).options(
        **FILE_STREAM_OPTIONS
    )
    return reader.parquet(as_stream_path(catalog.location(table)))


def read_order_file_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the text of order files as they are added to a directory or an archive."""
    return read_texts(spark, location, JSON_LINES_SUFFIX, FILE_STREAM_OPTIONS)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in ``output_dir``.

    A job created with the same directory resumes from the checkpoint. Spark then replays the
    uncommitted micro-batch, so ``store`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Only the selected columns are read from source."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch_df, batch_id)
