"""Pack documents into training sequences using the minimum bin slack heuristic.

Follows Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem"
(1999), seeding each bin with the largest item (Fleszar and Hindi, 2002). Pieces are hash
partitioned into evenly sized shards, each packed by one task, so distributing the work costs about
one partially filled sequence in ten thousand. Those tasks receive only lengths, never token ids.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Batches,
    binary_array,
    map_batches,
    lengths_to_offsets,
    ranges,
)
from tillbook.llm.documents import text_or_empty
from tillbook.llm.tokens import Encoder
from tillbook.session import get_shuffle_partitions
from tillbook.storage.workspace import materialize


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, *, end_id: int, capacity: int
) -> DataFrame:
    """Encode documents with the ``tokenizer`` definition and split those longer than ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Null or empty text encodes to just
    ``end_id``. Rows with null or duplicate ids are all processed, and other columns are ignored.
    """
    encoder = Encoder(tokenizer, end_id).on_workers(docs.sparkSession)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_ids, token_counts = encoder.value.encode(batch["text"])
            n_pieces = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = ranges(0, n_pieces)
            lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": binary_array(token_ids, lengths_to_offsets(lengths)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts, "text", tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, *, capacity: int, pieces_per_shard: int = 65_536
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence.

    Offsets start at 0 and leave no gaps; sequence ids are not consecutive. Duplicate rows are
    packed separately, and rows of equal length are assigned in stored order. Existing
    ``sequence_id`` and ``offset`` columns are replaced. The job fails if a ``length`` is null or
    not between 1 and ``capacity``. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = pieces.select(
        F.monotonically_increasing_id().alias("number"),
        "length",
        F.struct("*").alias("row"),
    )
    numbered = materialize(numbered, "pieces")
    n_shards = max(math.ceil(numbered.count() / pieces_per_shard), 1)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        bin_id, offset = place(shard["length"].to_numpy(), capacity)
        sequence_id = bin_id * n_shards + key[0].as_py()
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_id, "offset": offset}
        )

    assignments = (
        numbered.select("number", "length")
        .withColumn("shard", F.pmod(F.xxhash64("number"), n_shards).cast("int"))
        .repartitionById(
            min(n_shards, get_shuffle_partitions(pieces.sparkSession)), F.col("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "number long, sequence_id long, offset long")
    )
    return numbered.join(assignments, "number").select("row.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows (``sequence_id``, ``ids``, ``doc_ids``, ``offsets``) from packed pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and its offset within that bin."""
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every length must be from 1 to {capacity}")
    slots = []
    for bin_id, bin_items in enumerate(fill_bins(Counter(lengths.tolist()), capacity)):
        slots += zip(
            bin_items,
            [bin_id] * len(bin_items),
            lengths_to_offsets(np.array(bin_items)).tolist(),
        )
    assignments = np.empty((len(lengths), 3), np.int64)
    assignments[np.argsort(lengths, kind="stable")] = np.reshape(sorted(slots), (-1, 3))
    return assignments[:, 1].copy(), assignments[:, 2].copy()


def fill_bins(length_counts: Counter[int], capacity: int) -> Iterator[list[int]]:
    """Yield the item lengths of each bin, consuming ``length_counts`` in place.

    Each bin holds the longest remaining item plus the subset that best fills the space left.
    """
    lengths = sorted(length_counts)
    while lengths:
        seed = lengths[-1]
        length_counts[seed] -= 1
        bin_items = [
            seed,
            *find_best_fit_subset(length_counts, lengths, capacity - seed),
        ]
        length_counts[seed] += 1
        # Reuse this combination while enough items remain: removing items cannot improve the fit.
        used_counts = Counter(bin_items)
        repeats = min(
            length_counts[length] // count for length, count in used_counts.items()
        )
        yield from [bin_items] * repeats
        for length, count in used_counts.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                del lengths[bisect_right(lengths, length) - 1]


def find_best_fit_subset(
    length_counts: Counter[int], lengths: list[int], max_sum: int
) -> list[int]:
    """Return the subset of items with the largest sum not exceeding ``max_sum``.

    ``lengths`` must hold the lengths in ``length_counts`` in ascending order. Bit s of the
    ``reachable`` bitset is set if some subset sums to s. Long items are tried first, which saves
    the short ones for filling later bins.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, max_sum))):
        length = lengths[index]
        for _ in range(min(length_counts[length], max_sum // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    total, subset = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            subset.append(length)
            total -= length
    return subset
