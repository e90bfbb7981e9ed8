"""Skew-aware joins between a fact table and lookup tables of any size.

A guest account or a best seller can account for a third of all order lines. That is harmless while
the lookup table is small enough to broadcast. Beyond that size the join shuffles by key, so hot
keys are detected first and salted across many tasks. Spark's adaptive skew join optimisation is not
enough: it skips a join if one side is an aggregate or the next operator reuses its shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import (
    fits_broadcast,
    estimate_num_partitions,
    get_shuffle_partitions,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# Any key ranked below this by frequency accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

FILE_POSITION = "_file_position"

_KEYS_PER_BLOCK = 2_000_000

_LEFT_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def with_file_position(stored: DataFrame) -> DataFrame:
    """Add ``FILE_POSITION`` to a DataFrame read directly from Parquet, for use in join salting.

    Without it, salts derive from the input partition ID, which blocks pushdown of later filters.
    """
    metadata = stored.metadataColumn("_metadata")
    return stored.withColumn(
        FILE_POSITION, F.xxhash64(metadata["file_name"], metadata["row_index"])
    )


def join_lookups(
    facts: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookups``, a mapping from join key to a table with few rows per key.

    Equivalent to chained ``DataFrame.join`` calls. If both sides of a join are too large to
    broadcast, the key columns of ``facts`` are sampled eagerly.
    """
    return _join_salted(
        facts, lookups, hot_keys(facts, *_get_shuffle_join_keys(facts, lookups)), how
    )


def join_counts(
    facts: DataFrame, counts: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like ``join_lookups``, for one materialized lookup with a ``count`` of fact rows per key.

    Hot keys are derived from those counts, which avoids scanning ``facts`` for a sample.
    """
    salt_buckets = {}
    if _get_shuffle_join_keys(facts, {key: counts}):
        (total_rows,) = counts.agg(F.sum("count")).first()
        skew_threshold = (total_rows or 0) / (
            2 * get_shuffle_partitions(facts.sparkSession)
        )
        skewed_counts = counts.where(
            F.col("count") >= max(skew_threshold, MIN_SAMPLED_ROWS / SAMPLE_FRACTION)
        )
        top_keys = (
            skewed_counts.orderBy(F.desc("count"))
            .select(key, "count")
            .take(MAX_HOT_KEYS)
        )
        salt_buckets = {
            value: _num_salt_buckets(count, skew_threshold) for value, count in top_keys
        }
    return _join_salted(facts, {key: counts}, {key: salt_buckets}, how)


def join_exploded(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Like an inner ``join_lookups``, for a single lookup and an exploded fact table.

    Spark estimates the size of exploded rows from their input, so it may collect them all on the
    driver for a broadcast. This join ignores size estimates and always shuffles both sides.
    """
    return _join_salted(
        facts, {key: lookup.hint("merge")}, hot_keys(facts, key), "inner"
    )


def join_many_to_many(facts: DataFrame, lists: Mapping[str, DataFrame]) -> DataFrame:
    """Like an inner ``join_lookups``, for tables with any number of rows per key.

    A hot key is salted on the side where it is skewed. If it is skewed on both sides, it is
    distributed over the cross product of both salts.
    """
    shuffle_keys = _get_shuffle_join_keys(facts, lists)
    salt_buckets = hot_keys(facts, *shuffle_keys)
    fact_salts = {
        key: Salt(key, salt_buckets[key], f"_fact_salt_{key}") for key in lists
    }
    if FILE_POSITION in facts.columns:
        # Compute salts up front: they are mostly 0 and compress far better than the file position.
        for salt in fact_salts.values():
            facts = salt.spread(facts, *lists)
    for key, lookup in lists.items():
        fact_salt = fact_salts[key]
        lookup_salt = Salt(
            key, hot_keys(lookup, key)[key] if key in shuffle_keys else {}, "_list_salt"
        )
        salt_cols = [*fact_salt.columns, *lookup_salt.columns]
        left = lookup_salt.copy(
            facts
            if fact_salt.name in facts.columns
            else fact_salt.spread(facts, *lists)
        )
        right = fact_salt.copy(lookup_salt.spread(lookup, *lookup.columns))
        facts = left.join(right, [key, *salt_cols]).drop(*salt_cols)
    return facts


@contextmanager
def repeated_join(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``facts`` to a given lookup, for use in iterative algorithms.

    The facts are shuffled and sorted once and cached until the context exits, so each join shuffles
    only the lookup. Cached partitions are recomputed after executor loss.
    """
    salt = Salt(key, hot_keys(facts, key)[key])
    join_keys = [key, *salt.columns]
    partitioned = salt.spread(facts).repartition(
        estimate_num_partitions(facts), *join_keys
    )
    partitioned = partitioned.sortWithinPartitions(*join_keys).persist()
    try:
        yield lambda lookup: partitioned.join(
            salt.copy(lookup).hint("merge"), join_keys
        ).drop(*salt.columns)
    finally:
        partitioned.unpersist()


@contextmanager
def repeated_link_join(
    links: DataFrame, key: str, target: str, key_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``repeated_join``, for links that are aggregated by ``target`` after the join.

    The links are cached with 2D partitioning: a square grid with rows hashed by key, columns hashed
    by target and about one partition per core. Each key is replicated across one grid row, and each
    target's partial aggregates come from one grid column. An iteration therefore shuffles twice the
    grid's side length in records per key, regardless of the number of links.
    """
    num_cores = links.sparkSession.sparkContext.defaultParallelism
    grid_size = math.ceil(max(math.sqrt(num_cores), key_count / _KEYS_PER_BLOCK))
    row_offset = F.pmod(F.hash(key), grid_size) * grid_size
    partitioned = links.withColumn(
        "_cell", row_offset + F.pmod(F.hash(target), grid_size)
    )
    partitioned = partitioned.repartitionById(grid_size * grid_size, "_cell").persist()

    def join(lookup: DataFrame) -> DataFrame:
        partition_id = F.explode(F.sequence(row_offset, row_offset + (grid_size - 1)))
        replicated = lookup.withColumn("_cell", partition_id).repartitionById(
            grid_size * grid_size, "_cell"
        )
        return partitioned.join(replicated.hint("shuffle_hash"), ["_cell", key]).drop(
            "_cell"
        )

    try:
        yield join
    finally:
        partitioned.unpersist()


def hot_keys(
    rows: DataFrame, *keys: str, partitions: int | None = None
) -> defaultdict[str, dict]:
    """Find each key column's values (including null) that would fill at least half a partition.

    Each value maps to its number of salt buckets, a power of four that keeps each bucket well below
    one partition. The estimates come from a single sample and affect only data distribution, never
    join results. ``partitions`` defaults to the session's shuffle partition count.
    """
    salt_buckets = defaultdict(dict)
    if not keys:
        return salt_buckets
    key_name = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys))
    counts = (
        rows.select(*keys)
        # PySpark ignores the seed unless fraction is also passed as a keyword argument.
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupingSets([[], *([key] for key in keys)], *keys)
        .agg(F.count("*").alias("_rows"), key_name.alias("_column"))
        .orderBy(F.desc("_rows"), F.asc_nulls_first("_column"))
        .take(1 + MAX_HOT_KEYS * len(keys))
    )
    sample_size = counts[0]["_rows"] if counts else 0
    skew_threshold = sample_size / (
        2 * (partitions or get_shuffle_partitions(rows.sparkSession))
    )
    for row in counts[1:]:
        key, count = row["_column"], row["_rows"]
        if count >= max(skew_threshold, MIN_SAMPLED_ROWS):
            salt_buckets[key][row[key]] = _num_salt_buckets(count, skew_threshold)
    return salt_buckets


@dataclass(frozen=True)
class Salt:
    """An extra join column that splits hot ``key`` values using bucket counts from ``hot_keys``."""

    key: str
    hot: Mapping
    name: str = "_salt"

    @property
    def columns(self) -> list[str]:
        """The salt columns to add to the join keys; empty if there are no hot values."""
        return [self.name] if self.hot else []

    def spread(self, rows: DataFrame, *hash_cols: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of ``hash_cols`` and the row's ``FILE_POSITION`` (or input partition ID,
        if absent), so even duplicate rows are distributed. Unlike a random salt, it is
        deterministic across task retries.
        """
        if not self.hot:
            return rows
        num_buckets = F.when(F.isnull(self.key), self.hot.get(None, 1)).otherwise(
            self._parts()
        )
        origin = (
            F.col(FILE_POSITION)
            if FILE_POSITION in rows.columns
            else F.spark_partition_id()
        )
        return rows.withColumn(
            self.name, F.pmod(F.xxhash64(origin, *hash_cols), num_buckets)
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets, for the other side of the join."""
        if not self.hot:
            return rows
        return rows.withColumn(
            self.name, F.explode(F.sequence(F.lit(0), self._parts() - 1))
        )

    def _parts(self) -> Column:
        values_by_bucket_count: dict[int, list] = {}
        for value, num_buckets in self.hot.items():
            values_by_bucket_count.setdefault(num_buckets, []).append(value)
        cases = (
            F.when(F.col(self.key).isin(values), num_buckets)
            for num_buckets, values in values_by_bucket_count.items()
        )
        return F.coalesce(*cases, F.lit(1))


def _num_salt_buckets(count: int, skew_threshold: float) -> int:
    return 4 ** math.ceil(math.log(4 * count / skew_threshold, 4))


def _join_salted(
    facts: DataFrame,
    lookups: Mapping[str, DataFrame],
    salt_buckets: Mapping[str, Mapping],
    how: str,
) -> DataFrame:
    if how not in _LEFT_SALTABLE_JOIN_TYPES:
        raise ValueError(
            f"the join must be one of {_LEFT_SALTABLE_JOIN_TYPES}, not {how!r}"
        )
    for key, lookup in lookups.items():
        salt = Salt(key, salt_buckets[key])
        facts = salt.spread(facts, *lookups).join(
            salt.copy(lookup), [key, *salt.columns], how
        )
        facts = facts.drop(*salt.columns)
    return facts


def _get_shuffle_join_keys(
    facts: DataFrame, lookups: Mapping[str, DataFrame]
) -> list[str]:
    """Return the keys that need a shuffle join, where skew matters.

    The result is empty if ``facts`` is small enough to broadcast, such as a streaming micro-batch.
    """
    large_lookup_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    return large_lookup_keys if large_lookup_keys and not fits_broadcast(facts) else []
