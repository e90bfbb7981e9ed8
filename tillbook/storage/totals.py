"""Persisted aggregates that are updated incrementally from batches of new rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillbook.storage.table import PartitionSegment, Table


@dataclass(frozen=True)
class RunningTotals:
    """Grouped totals stored in a table, where each measure can be merged from partial aggregates.

    Each batch's totals are appended, so the cost of an update scales with the batch, not the
    table. ``read`` always returns one row per key. To keep reads cheap, the table is compacted
    ``merge_at`` segments at a time. Its partition column must be one of ``keys``.
    """

    table: Table
    keys: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]]
    merge_at: int = 16

    def add(
        self, totals_df: DataFrame, batch: int | None, properties: dict | None = None
    ) -> None:
        """Append one batch's totals, one row per key, unless the batch is already committed."""
        self.table.append(
            totals_df.select(*self.keys, *self.measures), batch, properties
        )
        self.table.compact(self.merge_at, self._combined)

    def restart(self, totals_df: DataFrame, properties: dict | None = None) -> None:
        """Overwrite all stored totals with ``totals_df``, which may have several rows per key."""
        self.table.replace(self._combined(totals_df), properties=properties)

    def fold(self) -> None:
        """Compact each partition into a single segment, so it can be read without a shuffle."""
        if unmerged := self._partial():
            self.table.merge_pieces(
                unmerged, self._combined(self.table.read_pieces(unmerged))
            )

    def read(self) -> DataFrame:
        """Return the totals across all batches."""
        unmerged = self._partial()
        merged_df = self.table.read_pieces(
            sorted(set(self.table.pieces()) - set(unmerged))
        )
        if not unmerged:
            return merged_df
        return merged_df.unionByName(self._combined(self.table.read_pieces(unmerged)))

    def _partial(self) -> list[PartitionSegment]:
        return self.table.crowded(lambda segment: segment.partition, 2)

    def _combined(self, totals_df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        ]
        return totals_df.groupBy(*self.keys).agg(*agg_exprs)
