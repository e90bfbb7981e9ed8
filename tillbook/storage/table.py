"""A Parquet table with atomic commits.

Overwriting a Parquet folder in place exposes partial writes to readers and loses the old data if
the job fails. Instead, Spark writes every change to a new folder, and a small commit file then
lists the folders that make up the table::

    <path>/data/write=<id>/Year=2023/part-....parquet
    <path>/commits/0000000007.json

Nothing is overwritten or deleted, so an interrupted write leaves the table unchanged.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from tillbook.storage.filesystem import Folder

Partition = int | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionSegment(NamedTuple):
    """The data that one write added to one partition. ``merges`` is its compaction level."""

    folder: str
    partition: Partition
    merges: int = 0


class Table:
    """A snapshot of the table at ``path``, taken when opened, plus this instance's own writes.

    Only one writer at a time is supported. A write fails if another writer has committed since the
    table was opened, but simultaneous commits cannot be detected on an object store.

    ``partition_by`` names a column of integers or path-safe strings and is fixed by the first
    write. ``properties`` holds user-defined metadata, which a write may update. A write may also
    carry a ``batch`` ID, which is committed with the data so that replaying the same batch is a
    no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        properties: dict | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._data = f"{self.path}/data"
        self._commits = Folder(spark, f"{self.path}/commits")
        if version := self._latest_version():
            self._state = json.loads(self._commits.read_text(_commit_name(version)))
        else:
            self._state = {
                "version": 0,
                "partition_by": partition_by,
                "properties": properties or {},
                "pieces": [],
                "batch_runs": [],
            }

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._state["version"] > 0

    @property
    def properties(self) -> dict:
        """The user-defined table properties."""
        return dict(self._state["properties"])

    @property
    def next_batch(self) -> int:
        """The highest committed batch ID plus one, or 0 if there is none."""
        return max((last + 1 for _, last in self._state["batch_runs"]), default=0)

    def pieces(
        self, partitions: Collection[Partition] | None = None
    ) -> list[PartitionSegment]:
        """Return the segments of the given partitions, or of the whole table."""
        segments = map(PartitionSegment._make, self._state["pieces"])
        return [
            segment
            for segment in segments
            if partitions is None or segment.partition in partitions
        ]

    def has_batch(self, batch: int | None) -> bool:
        """Return whether a write with this batch ID has been committed."""
        batch_ranges = self._state["batch_runs"]
        return batch is not None and any(
            first <= batch <= last for first, last in batch_ranges
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table."""
        return self.read_pieces(self.pieces(partitions))

    def read_pieces(self, segments: Collection[PartitionSegment]) -> DataFrame:
        """Read the given segments of the table."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        schema = StructType.fromJson(self._state["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{s.folder}" for s in segments)).select(
            *schema.names
        )

    def append(
        self, df: DataFrame, batch: int | None = None, properties: dict | None = None
    ) -> None:
        """Append ``df`` to the table, unless ``batch`` has already been committed."""
        if not self.has_batch(batch):
            self._commit([], self._write(df), df.schema, batch, properties)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        batch: int | None = None,
        properties: dict | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        if self.has_batch(batch):
            return
        new_segments = self._write(df)
        if partitions is not None and (
            unexpected := {s.partition for s in new_segments} - set(partitions)
        ):
            raise ValueError(
                f"rows belong to partitions that are not replaced: {unexpected}"
            )
        self._commit(
            self.pieces(partitions), new_segments, df.schema, batch, properties
        )

    def merge_pieces(
        self, segments: Collection[PartitionSegment], df: DataFrame
    ) -> None:
        """Replace ``segments`` with ``df``, which must represent the same data."""
        level = 1 + max(segment.merges for segment in segments)
        self._commit(
            segments, [s._replace(merges=level) for s in self._write(df)], df.schema
        )

    def compact(
        self, at: int = 16, combine: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge segments using ``combine`` when a partition has ``at`` or more on the same level.

        Compaction is tiered: small segments are merged with each other, and so are the results, so
        the number of times a row is rewritten is logarithmic in the number of writes.
        """
        while to_compact := self.crowded(
            lambda segment: (segment.partition, segment.merges), at
        ):
            self.merge_pieces(to_compact, combine(self.read_pieces(to_compact)))

    def crowded(
        self, key: Callable[[PartitionSegment], object], min_count: int
    ) -> list[PartitionSegment]:
        """Group segments by ``key`` and return those in groups of at least ``min_count``."""
        segments = self.pieces()
        counts = Counter(map(key, segments))
        return [segment for segment in segments if counts[key(segment)] >= min_count]

    def unused_folders(self) -> list[str]:
        """Return the folders orphaned by replaced or interrupted writes, for the caller to delete.

        Call only while no write is running, and let readers of earlier versions finish first.
        """
        referenced = {segment.folder.partition("/")[0] for segment in self.pieces()}
        names = Folder(self.spark, self._data).names()
        return [f"{self._data}/{name}" for name in names if name not in referenced]

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

        def is_uncommitted(version: int) -> bool:
            return not self._commits.has(_commit_name(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def _write(self, df: DataFrame) -> list[PartitionSegment]:
        folder = f"write=v{self._state['version'] + 1}-{uuid.uuid4().hex}"
        target_path = f"{self._data}/{folder}"
        partition_column = self._state["partition_by"]
        if partition_column is None:
            df.write.parquet(target_path)
            return [PartitionSegment(folder, None)]
        df.write.partitionBy(partition_column).parquet(target_path)
        parse = (
            int
            if isinstance(df.schema[partition_column].dataType, IntegralType)
            else str
        )
        segments = []
        for name in Folder(self.spark, target_path).names():
            value = name.removeprefix(f"{partition_column}=")
            partition = None if value == _NULL_PARTITION else parse(value)
            segments.append(PartitionSegment(f"{folder}/{name}", partition))
        return segments

    def _commit(
        self,
        old_segments: Collection[PartitionSegment],
        new_segments: list[PartitionSegment],
        schema: StructType,
        batch: int | None = None,
        properties: dict | None = None,
    ) -> None:
        # Store consecutive batch IDs as one range, so a stream's batch history does not grow.
        batch_ranges = self._state["batch_runs"]
        if batch is not None and batch_ranges and batch_ranges[-1][1] == batch - 1:
            batch_ranges = [*batch_ranges[:-1], [batch_ranges[-1][0], batch]]
        elif batch is not None:
            batch_ranges = [*batch_ranges, [batch, batch]]
        removed = set(old_segments)
        state = self._state | {
            "version": self._state["version"] + 1,
            "schema": schema.jsonValue(),
            "pieces": [segment for segment in self.pieces() if segment not in removed]
            + new_segments,
            "batch_runs": batch_ranges,
            "properties": self.properties | (properties or {}),
        }
        self._commits.create_text(_commit_name(state["version"]), json.dumps(state))
        self._state = state


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"
