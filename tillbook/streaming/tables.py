"""Streaming jobs that maintain the raw, enriched, deduplicated and corrected order line tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.maintenance.orders import OrderTable
from tillbook.plans.stages import enrich_orders
from tillbook.schemas import ORDER_COLUMNS
from tillbook.session import default_settings
from tillbook.sources.delivered import clean_lines
from tillbook.sources.files import is_archive
from tillbook.sources.load import validate_files
from tillbook.sources.orders_json import parse_orders, find_skipped_order_files
from tillbook.storage.table import Table
from tillbook.streaming.job import StreamJob, read_order_file_stream

# Keep state that grows with the data on the executors' disks, backed by the checkpoint.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class OrderFileIngest(StreamJob):
    """Append records from incoming order files to the raw order table and quarantine invalid files.

    Expects a stream from ``read_order_file_stream``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.orders = Table(spark, f"{output_dir}/raw_orders")
        self.quarantine = Table(spark, f"{output_dir}/refused_files")

    def take_in(self, location: str) -> DataFrame:
        """Ingest all available files at ``location``, also quarantining empty and hidden files."""
        orders_df = self.catch_up(read_order_file_stream(self.spark, location))
        if not is_archive(location):
            skipped_df = find_skipped_order_files(self.spark, location)
            skipped_df = skipped_df.join(
                self.quarantine.read(), "FileName", "left_anti"
            )
            if not skipped_df.isEmpty():
                self.quarantine.append(skipped_df)
        return orders_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_orders(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        load_result = validate_files(batch_df)
        for table, df in (self.quarantine, load_result.refused), (
            self.orders,
            load_result.records(),
        ):
            table.append(df, batch_id)
            table.compact()

    def read(self) -> DataFrame:
        return self.orders.read()


class EnrichedOrderFeed(StreamJob):
    """Enrich incoming order lines and append them to a table, keeping ``ReceivedAt``."""

    def __init__(self, customers: DataFrame, products: DataFrame, output_dir: str):
        super().__init__(customers.sparkSession, output_dir)
        self._details = customers, products
        self.table = Table(self.spark, f"{output_dir}/enriched_orders")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = (
            "OrderID",
            "OrderDate",
            "CustomerID",
            "ProductID",
            "Profit",
            "ReceivedAt",
        )
        return clean_lines(stream_df).select(*columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            enrich_orders(batch_df, *self._details, "ReceivedAt"), batch_id
        )
        self.table.compact()

    def read(self) -> DataFrame:
        return self.table.read()


class DeduplicatedOrderFeed(StreamJob):
    """Append the first occurrence of each order line and drop duplicates, however late they arrive.

    ``dropDuplicates`` would shuffle every copy of a line to one task, whereas an aggregation
    combines them before the shuffle. It tracks the timestamps of the first and last micro-batch
    containing each line, and the line is new if the two are equal.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = Table(spark, f"{output_dir}/order_lines")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*ORDER_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
            .drop("is_new")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Force evaluation on replay: Spark commits a batch's state only when it is computed.
            batch_df.write.format("noop").mode("append").save()
        self.table.append(batch_df, batch_id)
        self.table.compact()

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        with default_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            return super().start(stream_df, every)


class CorrectionFeed(StreamJob):
    """Upsert incoming corrections into an order table initialized from ``order_lines``."""

    def __init__(self, order_lines: DataFrame, output_dir: str):
        super().__init__(order_lines.sparkSession, output_dir)
        self.orders = OrderTable.create(order_lines, f"{output_dir}/orders")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.record(batch_df)

    def read(self) -> DataFrame:
        return self.orders.read()
