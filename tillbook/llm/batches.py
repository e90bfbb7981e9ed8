"""Utilities for processing text in Python workers using size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: word counts per text, flattened word indices and the vocabulary."""

    counts: np.ndarray
    places: np.ndarray
    vocabulary: pa.Array


def map_batches(
    df: DataFrame,
    column: str,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with about ``BATCH_BYTES`` of the non-null ``column`` per batch."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(slices(batches, column, BATCH_BYTES)), schema
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to about ``BATCH_BYTES`` of text at a time. Nulls become empty strings."""
    _limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})], "text", BATCH_BYTES)
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return apply_in_batches(F.coalesce(text, F.lit("")))


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Batches:
    """Split batches into slices whose ``column`` exceeds ``max_bytes`` by at most one value."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[column]).to_numpy()
        slice_starts = np.flatnonzero(
            np.diff(lengths_to_starts(byte_lengths) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and split them on whitespace."""
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    word_lists = pc.utf8_split_whitespace(trimmed)
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).to_numpy()
    return TokenizedTexts(counts, encoded.indices.to_numpy(), encoded.dictionary)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n strings and their n + 1 boundary offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective mixing function on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n consecutive segments to their n + 1 boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_starts(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets."""
    return lengths_to_offsets(lengths)[:-1]


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Spark's Arrow batch size at ``BATCH_BYTES``, unless the session already configures it.

    Each task holds several copies of a batch off-heap. The setting cannot be restored afterwards,
    because Spark reads it lazily at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
