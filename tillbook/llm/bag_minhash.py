"""BagMinHash signatures over the multiset of word shingles in a text.

See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are discretised
into levels 1, 2, 3, ... Each (element, level) pair has a Poisson process of rate 1, whose points
are assigned to random signature components. Each component stores its minimum point over all levels
up to each element's weight. Two bags match on a component with probability equal to their weighted
Jaccard similarity.

The processes form a tree: a process covering a range of levels is split in half only if its first
point is below the time limit, so a weight of one million takes about twenty steps. The paper's heap
is replaced by vectorised sweeps over all bags in a batch.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import (
    hash_strings,
    splitmix64,
    lengths_to_offsets,
    ranges,
    split_words,
    lengths_to_starts,
)

# About e**-3 of bags have an empty component at the initial time limit and retry with it doubled.
_HEADROOM = 3.0
_MIN_POINTS_PER_SWEEP = 1 << 14


class ShingleBags(NamedTuple):
    """Shingle counts per text and the flattened shingle hashes, sorted within each text."""

    sizes: np.ndarray
    shingles: np.ndarray

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, hash and occurrence count of each distinct shingle in each bag."""
        is_run_start = np.ones(len(self.shingles), bool)
        is_run_start[1:] = self.shingles[1:] != self.shingles[:-1]
        is_run_start[lengths_to_starts(self.sizes)] = True
        run_starts = np.flatnonzero(is_run_start)
        bag_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[run_starts]
        return (
            bag_ids,
            self.shingles[run_starts],
            np.diff(run_starts, append=len(self.shingles)),
        )

    def occurrences(self) -> np.ndarray:
        """Hash each shingle together with its occurrence index, converting each bag to a set.

        The intersection of two such sets has the same size as the multiset intersection.
        """
        _, _, weight = self.weighted()
        return self.shingles ^ splitmix64(ranges(0, weight).view(np.uint64))


class _Processes(NamedTuple):
    """A batch of Poisson processes, each covering one element's levels in ``(low, high]``."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))

    def seed(self) -> np.ndarray:
        return splitmix64(
            self.element ^ splitmix64((self.low << 32 | self.high).view(np.uint64))
        )

    def restarted(self) -> "_Processes":
        """Return a copy with each ``first_point`` advanced by an exponential waiting time."""
        wait_time = _to_exponential(self.seed()) / (self.high - self.low)
        return self._replace(first_point=self.first_point + wait_time)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash lowercased ``shingle_size``-word shingles. A shorter or empty text yields one shingle."""
    words = split_words(texts)
    padded_lengths = np.maximum(words.counts, shingle_size)
    starts = lengths_to_starts(padded_lengths)
    sizes = padded_lengths - (shingle_size - 1)
    word_hashes = np.zeros(padded_lengths.sum() + shingle_size, np.uint64)
    word_hashes[ranges(starts, words.counts)] = hash_strings(words.vocabulary)[
        words.places
    ]
    window_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    for i, multiplier in enumerate(
        splitmix64(np.arange(shingle_size, dtype=np.uint64)) | np.uint64(1)
    ):
        window_hashes += word_hashes[i : i + len(window_hashes)] * multiplier
    shingles = splitmix64(window_hashes[ranges(starts, sizes)])
    offsets = lengths_to_offsets(sizes).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    return ShingleBags(sizes.astype(np.int64), shingles)


def compute_signatures(bags: ShingleBags, length: int) -> np.ndarray:
    """Compute a signature of ``length`` components for each bag, independently of other bags."""
    bag_ids, element, weight = bags.weighted()
    minima = np.full((len(bags.sizes), length), np.inf)
    time_limit = length * (np.log(length) + _HEADROOM) / bags.sizes
    while len(bag_ids):
        _update_minima(
            minima,
            _expand_to_leaf_processes(bag_ids, element, weight, time_limit),
            time_limit,
        )
        retry = np.isinf(minima).any(axis=1)[bag_ids]
        bag_ids = bag_ids[retry]
        element = element[retry]
        weight = weight[retry]
        time_limit = 2 * time_limit
    # Cast to float32 to mask last-digit differences in log implementations across machines.
    return minima.astype(np.float32)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key. Different bands get different keys."""
    components = signatures.view(np.uint32).reshape(len(signatures), n_bands, -1)
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for row in range(components.shape[2]):
        keys = splitmix64(keys ^ components[:, :, row])
    return keys.view(np.int64)


def _expand_to_leaf_processes(
    bag_ids: np.ndarray, element: np.ndarray, weight: np.ndarray, time_limit: np.ndarray
) -> _Processes:
    """Return single-level processes, up to each element's weight, that start before the time limit.

    The root processes cover levels 1, 2, 3-4, 5-8, ..., so the common case of weight 1 needs no
    split.
    """
    n_roots = np.frexp(weight - 1)[1] + 1
    high = 1 << ranges(0, n_roots)
    root_fields = (np.repeat(field, n_roots) for field in (bag_ids, element, weight))
    processes = _Processes(
        *root_fields, high >> 1, high, np.zeros(len(high))
    ).restarted()
    leaves = []
    while len(processes.bag):
        is_below_limit = processes.first_point < time_limit[processes.bag]
        is_relevant = is_below_limit & (processes.low < processes.weight)
        is_leaf = processes.high - processes.low == 1
        leaves.append(processes.where(is_relevant & is_leaf))
        processes = _split_processes(processes.where(is_relevant & ~is_leaf))
    return _Processes(*map(np.concatenate, zip(*leaves)))


def _split_processes(processes: _Processes) -> _Processes:
    """Split each process: a random half inherits its first point and the other draws a new one."""
    low, high = processes.low, processes.high
    mid = (low + high) >> 1
    lower_inherits = (processes.seed() & np.uint64(1)).astype(bool)

    def select_half(is_lower: np.ndarray) -> _Processes:
        bounds = {
            "low": np.where(is_lower, low, mid),
            "high": np.where(is_lower, mid, high),
        }
        return processes._replace(**bounds)

    return _Processes(
        *map(
            np.concatenate,
            zip(select_half(lower_inherits), select_half(~lower_inherits).restarted()),
        )
    )


def _update_minima(
    minima: np.ndarray, leaves: _Processes, time_limit: np.ndarray
) -> None:
    """Update ``minima`` in place with all leaf process points below their bag's time limit."""
    length = minima.shape[1]
    row_offset = leaves.bag * length
    time_limit = time_limit[leaves.bag]
    rng_state = leaves.seed()
    next_time = leaves.first_point
    while len(next_time):
        # Short texts leave a few long-running processes, so advance those by many steps per sweep.
        n_steps = 1 + min(_MIN_POINTS_PER_SWEEP // len(next_time), length)
        draws = splitmix64(rng_state + np.arange(n_steps, dtype=np.uint64)[:, None])
        component = ((draws & np.uint64(0xFFFFFF)) * np.uint64(length)).view(
            np.int64
        ) >> 24
        arrival_times = np.concatenate([next_time[None], _to_exponential(draws)])
        for step in range(n_steps):
            arrival_times[step + 1] += arrival_times[step]
        points = np.where(arrival_times[:-1] < time_limit, arrival_times[:-1], np.inf)
        np.minimum.at(minima.ravel(), (row_offset + component).ravel(), points.ravel())
        active = np.flatnonzero(arrival_times[-1] < time_limit)
        rng_state = rng_state[active] + np.uint64(n_steps)
        next_time = arrival_times[-1][active]
        row_offset = row_offset[active]
        time_limit = time_limit[active]


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits of random integers to exponential samples with mean 1."""
    return -np.log(((draws >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
