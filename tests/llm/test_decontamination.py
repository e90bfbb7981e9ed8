"""Contamination tests using synthetic questions, verbatim and with changed numbers, names and units."""

import re

import pytest

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.shops import read_table
from tillbook.llm.decontamination import detect_contamination, drop_contaminated
from tillbook.llm.queries import benchmark_contamination

QUESTION = (
    "{} walks {} {} to the market, where {} buys {} pears. On the way back {} rests after {} {}. "
    "How many pears can {} eat before reaching home?"
)
ORIGINAL = QUESTION.format("Mara", 12, "miles", "Mara", 5, "Mara", 3, "miles", "Mara")
SHORT = "Which river flows through old Quorvia?"
ITEMS = [
    (1, ORIGINAL),
    (9, ORIGINAL),
    (2, SHORT),
    (3, "Yes or no?"),
    (4, None),
    (None, ""),
]


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        spark.createDataFrame(ITEMS, "item_id long, text string")
    )


def test_sample_matches_13_gram_overlap_reference(spark, sample_dir):
    def get_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(get_ngrams(row["text"]) for row in read_table(sample_dir, "benchmark"))
    )
    rows = read_table(sample_dir, "documents")
    expected = sorted(
        (row["doc_id"], not benchmark_ngrams.isdisjoint(get_ngrams(row["text"])))
        for row in rows
    )
    result_df = benchmark_contamination(spark, sample_dir)
    assert not uses_python_workers(result_df) and any(
        contaminated for _, contaminated in expected
    )
    assert sorted_rows(result_df.select("doc_id", "contaminated")) == expected


def test_detects_variants_and_ignores_near_misses(spark, benchmark):
    """Each case maps a passage to the matched item ID and the number of changed slot values."""
    cases = {
        ORIGINAL: (1, 0),
        ORIGINAL.upper(): (1, 0),
        ORIGINAL.title(): (1, 0),
        re.sub(r"\W+", " | ", ORIGINAL.lower()): (1, 0),
        ORIGINAL.replace("On the way", "On the long way"): (1, 0),
        " ".join(ORIGINAL.split()[:13]): (1, 0),
        QUESTION.format(
            "Tobin", "7.5", "km", "Tobin", "nine", "Tobin", 2, "km", "Tobin"
        ): (1, 5),
        QUESTION.format("Ann", 7, "km", "Bo", 9, "Cy", 2, "hours", "Di"): (None, None),
        " ".join(ORIGINAL.split()[:12]): (None, None),
        ORIGINAL.replace("pears", "plums").replace("the", "a"): (None, None),
        SHORT.replace("Quorvia", "Belmora"): (2, 1),
        "Which river flows through": (None, None),
        "Yes or no?": (None, None),
        "A B C 1 2 3 km " * 30: (None, None),
    }
    rows = [
        (n, f"{prose(n, 20)} {passage} {prose(-n, 20)}")
        for n, passage in enumerate(cases)
    ]
    results = (
        detect_contamination(documents(spark, rows), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(cases, ((row.item_id, row.changed_slots) for row in results))) == cases
    )
    assert all(
        row.contaminated == row.n_items == (row.item_id is not None) for row in results
    )


def test_slot_consistency_is_checked_per_occurrence(spark, benchmark):
    variants = (ORIGINAL.replace("Mara", name) for name in ("Ann", "Bo"))
    (result,) = detect_contamination(
        documents(spark, [(1, " ".join(variants))]), benchmark
    ).collect()
    assert (result.contaminated, result.matched_tokens) == (True, len(ORIGINAL.split()))


def test_handles_skewed_contamination_and_edge_cases(spark, no_broadcast, benchmark):
    clean_rows = edge_case_rows() + [
        (n, prose(n, 10)) for n in range(10, 1000) if n % 3
    ]
    contaminated_rows = [(n, f"{prose(n, 10)} {ORIGINAL}") for n in range(12, 1000, 3)]
    contaminated_rows += [
        (5, SHORT),
        (None, SHORT),
        (None, SHORT),
        (7, f"{prose('long', 150_000)} {ORIGINAL}"),
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    expected = [(row[0], False) for row in clean_rows] + [
        (row[0], True) for row in contaminated_rows
    ]
    result_df = detect_contamination(docs, benchmark).select("doc_id", "contaminated")
    assert sorted_rows(result_df) == sorted_rows(expected)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(clean_rows)


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert detect_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(documents(spark, [(1, ORIGINAL)]), benchmark.limit(0)).count()
        == 1
    )
