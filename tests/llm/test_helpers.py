"""Tests for the helpers shared by the text operators."""

from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.llm.corpus import documents
from tillbook.llm.arrays import prefix_scan
from tillbook.llm.batches import ranges, slices, split_words
from tillbook.llm.documents import sample_by_hash, split_by_bloom_filter


def test_bloom_filter_keeps_all_matches_and_few_false_positives_without_shuffle(
    spark, no_broadcast
):
    df = spark.range(100_000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys_df = df.where("id IS NULL OR id % 100 = 1")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, "id")
    assert keys_df.exceptAll(candidates_df).isEmpty()
    assert (
        candidates_df.count() < 1020
        and candidates_df.count() + unmatched_df.count() == 100_000
    )
    assert (
        "SortMergeJoin"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sample_by_hash_is_bounded_distinct_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n % 50}") for n in range(200)]
    single_partition_df, multi_partition_df = (
        sample_by_hash(documents(spark, rows, n), "text", 7).select("text")
        for n in (1, 5)
    )
    assert sorted_rows(single_partition_df) == sorted_rows(multi_partition_df)
    assert len(set(single_partition_df.collect())) == single_partition_df.count() == 7
    assert sample_by_hash(documents(spark, []), "text", 7).isEmpty()


def test_prefix_scan_computes_running_sum_and_max_for_any_length(spark):
    lists = [
        [(7 * n) % 11 for n in range(length)] for length in (0, 1, 2, 3, 8, 9, 100)
    ]
    df = spark.createDataFrame([(values,) for values in lists], "numbers array<int>")
    result_df = df.select(
        *(prefix_scan(F.col("numbers"), combine) for combine in (add, F.greatest))
    )
    assert list(map(tuple, result_df.collect())) == [
        (list(accumulate(values)), list(accumulate(values, max))) for values in lists
    ]


def test_slices_preserve_rows_and_exceed_limit_by_at_most_one_value():
    texts = ["", "a" * 4, "b" * 4, "c" * 50, "", "d"]
    chunks = [
        batch["text"].to_pylist()
        for batch in slices([pa.record_batch({"text": texts})], "text", 6)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) <= 6 for chunk in chunks)


def test_split_words_matches_python_split():
    texts = ["  One\ttwo \n\nTHREE Zoë ", "one"]
    words = split_words(pa.array(texts))
    assert words.counts.tolist() == [4, 1]
    assert (
        words.vocabulary.take(words.places).to_pylist()
        == " ".join(texts).lower().split()
    )


def test_ranges_skips_empty_ranges():
    assert ranges(np.array([5, 9, 0]), np.array([2, 0, 3])).tolist() == [5, 6, 0, 1, 2]
