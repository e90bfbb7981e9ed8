"""Near-duplicate similarity settings and exact verification of candidate blocks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bag_minhash import ShingleBags, build_shingle_bags
from tillbook.llm.batches import ranges, lengths_to_starts

# Each text counts as at least this many shingles, which also caps the number of texts per block.
_MIN_LOAD = 128


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Text is lowercased and split on whitespace. A pair with similarity s shares no band with
    probability (1 - s ** band_rows) ** bands: by default 3e-6 at 0.8, and 4e-13 at 0.9.
    ``block_shingles`` is the approximate maximum number of shingles a task verifies at once; it
    does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 1 << 19


def jaccard[T: (np.ndarray, Column)](overlap: T, size: T, other_size: T) -> T:
    """Compute the Jaccard similarity of two bags from their overlap and sizes."""
    return overlap / (size + other_size - overlap)


def blocks_needed(config: NearDedupConfig, condition: Column | bool = True) -> Column:
    """Aggregate ``size`` into the number of blocks needed for the texts matching ``condition``."""
    load = F.sum(F.when(F.lit(condition), F.greatest("size", F.lit(_MIN_LOAD))))
    return F.ceil(load / config.block_shingles)


def verify(candidates: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return edges between labels with near-duplicate ``text``, per ``pivot`` and ``block``."""

    def verify_block(block: pa.Table) -> pa.Table:
        bags = build_shingle_bags(block["text"].combine_chunks(), config.shingle_words)
        edges = list(
            find_spanning_edges(bags, block["label"].to_numpy(), config.threshold)
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["Node", "Root"]
        )

    return candidates.groupBy("pivot", "block").applyInArrow(
        verify_block, "Node long, Root long"
    )


def find_spanning_edges(
    bags: ShingleBags, labels: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that span each connected component of the bag similarity graph.

    Bags with the same label are treated as already connected. The traversal compares each bag only
    with unvisited bags that share enough shingles with other labels to reach the threshold.
    """
    sizes = bags.sizes
    starts = lengths_to_starts(bags.sizes)
    vocabulary, shingle_ids = np.unique(bags.occurrences(), return_inverse=True)
    shingle_labels = np.repeat(labels, sizes)
    reference_labels = np.empty(len(vocabulary), labels.dtype)
    reference_labels[shingle_ids] = shingle_labels
    is_shared = (
        np.bincount(shingle_ids, reference_labels[shingle_ids] != shingle_labels) > 0
    )
    shared_counts = np.add.reduceat(is_shared[shingle_ids], starts, dtype=np.int64)
    unvisited = shared_counts / sizes >= threshold
    in_current_bag = np.zeros(len(vocabulary), bool)

    def visit_label(label: int) -> list[int]:
        bag_indices = np.flatnonzero(unvisited & (labels == label))
        unvisited[bag_indices] = False
        return bag_indices.tolist()

    def find_similar_bags(bag: int) -> np.ndarray:
        max_overlap = np.minimum(shared_counts, shared_counts[bag])
        candidates = np.flatnonzero(
            unvisited & (jaccard(max_overlap, sizes, sizes[bag]) >= threshold)
        )
        bag_shingles = shingle_ids[starts[bag] : starts[bag] + sizes[bag]]
        in_current_bag[bag_shingles] = True
        overlap_mask = in_current_bag[
            shingle_ids[ranges(starts[candidates], sizes[candidates])]
        ]
        in_current_bag[bag_shingles] = False
        overlap = np.add.reduceat(
            overlap_mask, lengths_to_starts(sizes[candidates]), dtype=np.int64
        )
        return candidates[jaccard(overlap, sizes[candidates], sizes[bag]) >= threshold]

    for root in np.unique(labels[unvisited]).tolist():
        frontier = visit_label(root)
        while frontier and unvisited.any():
            for label in np.unique(labels[find_similar_bags(frontier.pop())]).tolist():
                frontier += visit_label(label)
                yield label, root
