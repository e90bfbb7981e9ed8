"""Operations over a global ordering that avoid shuffling all rows to a single partition."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillbook.session import estimate_num_partitions, get_shuffle_partitions
from tillbook.storage.workspace import materialize

RANGE_ID = "_range"

_BITS_PER_LEVEL = (10, 16, 16, 16)
_NUMBERS_PER_TASK = 65_536


def partition_by_range(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` into roughly equal partitions, with their IDs in column ``RANGE_ID``.

    The boundaries are sampled, so the result is materialized to keep them consistent across reads.
    """
    partitioned = df.repartitionByRange(estimate_num_partitions(df), *order_by)
    return materialize(
        partitioned.withColumn(RANGE_ID, F.spark_partition_id()), "ranges"
    )


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column], *value_cols: str
) -> DataFrame:
    """Add an inclusive running sum ``<name>SoFar`` and a grand total ``<name>InAll`` per column.

    ``value_cols`` must be non-null and ``order_by`` must be unique. Each range partition is summed
    independently, then offset by the totals of the preceding ones. Only one row of totals per
    partition is collected to the driver.
    """
    partitioned = partition_by_range(df, *order_by)
    totals = partitioned.groupBy(RANGE_ID).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    totals_by_range = {row[RANGE_ID]: row for row in totals.collect()}
    range_ids = range(max(totals_by_range, default=0) + 1)
    window = (
        Window.partitionBy(RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {}
    for name in value_cols:
        sums = (
            totals_by_range[range_id][name] if range_id in totals_by_range else 0
            for range_id in range_ids
        )
        offsets = _array_literal(
            list(accumulate(sums, initial=0)), totals.schema[name].dataType
        )
        columns[f"{name}SoFar"] = F.sum(name).over(window) + offsets[F.col(RANGE_ID)]
        columns[f"{name}InAll"] = offsets[len(range_ids)]
    return partitioned.withColumns(columns).drop(RANGE_ID)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``. ``order_by`` must be unique."""
    numbered = with_running_sums(df.withColumn("_one", F.lit(1)), order_by, "_one")
    return numbered.select(*df.columns, F.col("_oneSoFar").alias(output_col))


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row ``num_copies`` times (at least 1), with a 1-based index in ``index_col``.

    Large counts are first split into chunks, which are distributed across tasks.
    """
    unchunked = df.where(num_copies <= _NUMBERS_PER_TASK).withColumn("_start", F.lit(1))
    chunked = (
        df.where(num_copies > _NUMBERS_PER_TASK)
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(1), num_copies, F.lit(_NUMBERS_PER_TASK))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_start")
    )
    start = F.col("_start")
    indices = F.sequence(start, F.least(start + (_NUMBERS_PER_TASK - 1), num_copies))
    return (
        unchunked.union(chunked)
        .withColumn(index_col, F.explode(indices))
        .drop("_start")
    )


def find_sequence_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the gaps in an integer column as ranges from ``FirstMissing`` to ``LastMissing``.

    Adjacent spans of existing values are compared within blocks of 65,536 consecutive integers.
    Each block is then collapsed to one span and compared within its parent block, with four levels
    covering 64 bits. No window partition exceeds 65,536 rows, however dense or sparse the values.
    """
    spans = _find_contiguous_spans(df, column)
    adjacent_pairs = []
    for bits in _BITS_PER_LEVEL:
        spans = spans.withColumn("Block", F.shiftrightunsigned("Block", bits))
        previous_high = F.lag("High").over(Window.partitionBy("Block").orderBy("Low"))
        adjacent_pairs.append(
            spans.select(previous_high.alias("Below"), F.col("Low").alias("Above"))
        )
        spans = spans.groupBy("Block").agg(
            F.min("Low").alias("Low"), F.max("High").alias("High")
        )
    gap_start = F.col("Below") + 1
    gap_end = F.col("Above") - 1
    return (
        reduce(DataFrame.union, adjacent_pairs)
        .where(gap_start < F.col("Above"))
        .select(gap_start.alias("FirstMissing"), gap_end.alias("LastMissing"))
    )


def _find_contiguous_spans(df: DataFrame, column: str) -> DataFrame:
    """Return the endpoints of each contiguous span of values within a ``Block`` of 64 integers.

    Every endpoint appears in ``Low``; upper endpoints also appear in ``High``. Each block is encoded
    as a 64-bit bitmap, which compresses dense IDs 64-fold before the shuffle.
    """
    values = df.select(F.col(column).cast("bigint").alias("Value")).dropna()
    bitmaps = values.groupBy(F.expr("Value >>> 6").alias("Block")).agg(
        F.expr("bit_or(1L << int(Value & 63))").alias("Word")
    )
    is_span_start = F.expr("bit_get(Word & ~(Word << 1), Place) = 1")
    is_span_end = F.expr("bit_get(Word & ~(Word >>> 1), Place) = 1")
    value = F.expr("(Block << 6) + Place")
    return (
        bitmaps.withColumn("Place", F.explode(F.expr("sequence(0, 63)")))
        .where(is_span_start | is_span_end)
        .select("Block", value.alias("Low"), F.when(is_span_end, value).alias("High"))
    )


def _array_literal(values: list[int | Decimal], element_type: DataType) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(ArrayType(element_type))
