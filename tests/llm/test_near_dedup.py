"""Test BagMinHash against exact weighted Jaccard similarity, and clustering against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.shops import read_table
from tillbook.llm import bag_minhash, crowded_circles, near_dedup
from tillbook.llm.bag_minhash import ShingleBags, build_shingle_bags, compute_signatures
from tillbook.llm.near_copies import NearDedupConfig, verify
from tillbook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillbook.llm.queries import near_duplicate_classes


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard_similarity(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    groups = set(map(tuple, inverted_index.values()))
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left, right in {pair for group in groups for pair in combinations(group, 2)}:
        if (
            right not in clusters[left]
            and jaccard_similarity(bags[left], bags[right]) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (n, min(group), len(group), n == min(group)) for n, group in clusters.items()
    )


def make_bags(*weighted_bags: dict[int, int]) -> ShingleBags:
    sorted_bags = [sorted(Counter(bag).elements()) for bag in weighted_bags]
    return ShingleBags(
        np.array(list(map(len, sorted_bags))), np.array(sum(sorted_bags, []), np.uint64)
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 2}),
        ({1: 5}, {1: 7}),
        ({1: 700, 2: 3}, {1: 1000, 3: 40}),
        ({1: 3, 2: 20, 3: 1}, {1: 6, 2: 11, 4: 2}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    num_hashes, trials = 160, 60
    shifted_bags = [
        {(n << 32) + key: bag[key] for key in bag}
        for n in range(trials)
        for bag in (one, other)
    ]
    signatures = compute_signatures(make_bags(*shifted_bags), num_hashes)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = jaccard_similarity(Counter(one), Counter(other))
    expected_std = np.sqrt(similarity * (1 - similarity) / num_hashes)
    assert match_rates.mean() == pytest.approx(
        similarity, abs=4 * expected_std / np.sqrt(trials)
    )
    assert match_rates.std() == pytest.approx(expected_std, rel=0.35)


def test_signature_is_independent_of_batch_and_initial_time_limit(monkeypatch):
    texts = ["", "one", "la " * 999, prose(1, 7), prose(2, 3000)]
    batched = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    monkeypatch.setattr(bag_minhash, "_HEADROOM", -4.5)
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert sorted_rows(
        near_duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(rows)


def test_clustering_is_weighted_and_transitive_with_inclusive_threshold(spark):
    phrase = prose("chorus", 10) + " "
    base = prose("base", 104).split()
    texts = [phrase * 10, phrase * 11, phrase * 20]
    texts += [" ".join(base[:length]) for length in (104, 84, 68, 55)] + [
        " ".join(base).upper()
    ]
    clusters_df = find_near_duplicates(documents(spark, list(enumerate(texts))))
    assert [row[1] for row in sorted_rows(clusters_df)] == [0, 0, 2, 3, 3, 3, 6, 3]


@pytest.mark.parametrize("block_shingles", [600, 1 << 19])
def test_skewed_buckets_match_brute_force_for_any_block_size(
    spark, no_broadcast, block_shingles
):
    rng = random.Random(1)
    original = prose("original", 150)
    passage = prose("passage", 80)
    texts = [
        replace_words(original, rng.sample(range(150), rng.randint(2, 5)), n)
        for n in range(150)
    ]
    texts += [f"{passage} {prose(n // 2, 5 + n // 2)} {n}" for n in range(100)]
    rows = list(enumerate(texts + 20 * texts[:2]))
    clusters_df = find_near_duplicates(
        documents(spark, rows), NearDedupConfig(block_shingles=block_shingles)
    )
    assert sorted_rows(clusters_df) == brute_force_clusters(rows)


def test_large_cluster_and_shared_passage_take_linear_work_in_small_blocks(
    spark, monkeypatch
):
    original = prose("original", 200)
    passage = prose("passage", 80)
    block_sizes = []

    def count_and_verify(assignments_df, copies):
        block_sizes.extend(
            row["count"]
            for row in assignments_df.groupBy("pivot", "block").count().collect()
        )
        return verify(assignments_df, copies)

    for module in near_dedup, crowded_circles:
        monkeypatch.setattr(module, "verify", count_and_verify)
    texts = [replace_words(original, [n % 200], n) for n in range(2000)]
    texts += [f"{passage} {prose(n, 40)}" for n in range(2000)]
    clusters_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), NearDedupConfig(block_shingles=10_000)
    )
    assert sorted_rows(clusters_df.groupBy("class_size").count()) == [
        (1, 2000),
        (2000, 2000),
    ]
    assert max(block_sizes) < 150 and sum(block_sizes) < 4 * len(texts)


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (9, replace_words(edge_case_rows()[3][1], [70_000], "long")),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert sorted_rows(find_near_duplicates(docs_df)) == [
        (None, None, 1, True),
        (None, 1, 4, False),
        (-(2**63), -(2**63), 1, True),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 1, 4, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (5, 5, 2, True),
        (5, 5, 2, True),
        (9, 4, 2, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = set(edge_case_rows()) - {(2, ""), (3, " \n\t"), (None, None)}
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        expected
    )


def test_handles_empty_table(spark):
    clusters_df = find_near_duplicates(documents(spark, []))
    assert (
        clusters_df.columns == ["doc_id", "class_id", "class_size", "kept"]
        and clusters_df.isEmpty()
    )
