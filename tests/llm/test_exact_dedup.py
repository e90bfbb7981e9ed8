"""Tests for exact deduplication: parity with reference SQL, forced hash collisions and edge cases."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    uses_python_workers,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm.exact_dedup import (
    ExactDedupConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillbook.llm.queries import exact_duplicate_groups
from tillbook.specs import get_spec_sql


def assert_matches_sql(spark, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(get_spec_sql(exact_duplicate_groups)).to_arrow_table()
    result_df = exact_duplicate_groups(spark, data_dir)
    assert not uses_python_workers(result_df)
    assert_same_rows(result_df, expected)


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [*edge_case_rows(), (10, "Éa B"), (11, "ÉA b"), (12, "éa b")],
        [(n, prose(n % 1500 if n % 3 else "hot", 5)) for n in range(6000)],
    ],
    ids=["empty", "odd", "a third are copies of one text"],
)
def test_edge_cases_match_sql(spark, no_broadcast, tmp_path, rows):
    assert_matches_sql(spark, write_corpus(tmp_path, rows))


def test_default_config_is_case_sensitive_and_keeps_smallest_id(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(7, "a"), (3, "a"), (None, "a"), (5, "A")])
    )
    lowercase_hash, uppercase_hash = (sha256(text).hexdigest() for text in (b"a", b"A"))
    assert sorted_rows(result_df) == [
        (None, 3, 3, False, lowercase_hash),
        (3, 3, 3, True, lowercase_hash),
        (5, 5, 1, True, uppercase_hash),
        (7, 3, 3, False, lowercase_hash),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(1, "ab"), (2, "ac"), (3, "ab"), (4, "a"), (5, "b")]
    collision_config = ExactDedupConfig(
        content_hash=lambda text: F.substring(text, 1, 1)
    )
    result_df = find_exact_duplicates(documents(spark, rows), collision_config)
    assert sorted_rows(result_df.select("doc_id", "keep_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 4),
        (5, 5),
    ]


def test_keeps_one_complete_row_per_text(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.exceptAll(docs).isEmpty()
    expected = set(edge_case_rows()) - {(2, ""), (None, None)}
    assert sorted_rows(deduped_df.select("doc_id", "text")) == sorted_rows(expected)


def test_deduplicates_case_variants_with_same_id(spark):
    docs = documents(spark, [(1, "copy"), (1, "Copy"), (2, "COPY")])
    (row,) = drop_exact_duplicates(
        docs, ExactDedupConfig(fold_ascii_case=True)
    ).collect()
    assert row.doc_id == 1
