"""Test PII rules against Python regexes, and identifier bootstrapping. All PII is synthetic."""

import random
import re
from hashlib import sha256

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    uses_python_workers,
    with_conflicting_columns,
    write_corpus,
)
from tests.shops import read_table
from tillbook.llm.personal_data import BootstrapConfig, find_personal_data
from tillbook.llm.queries import personal_data_spans


def digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def is_card(text: str) -> bool:
    luhn_terms = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(text))))
    return (
        16 <= len(digits(text)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def assert_matches_reference_rules(spark, data_dir: str) -> None:
    expected = []
    for row in read_table(data_dir, "documents"):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, row["text"] or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        serialized = ",".join(sum(spans_by_kind, []))
        expected.append(
            (
                row["doc_id"],
                *map(len, spans_by_kind),
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    spans_df = personal_data_spans(spark, data_dir)
    assert not uses_python_workers(spans_df)
    actual = [
        (*row[:-1], re.sub(",?identifier:[0-9:]+", "", row.spans))
        for row in spans_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def discovered(spark, texts: list[str], **options) -> list[tuple]:
    spans_df = find_personal_data(
        with_conflicting_columns(documents(spark, list(enumerate(texts)))), **options
    )
    return sorted(
        (texts[doc_id][span.start : span.end], span.resembles)
        for doc_id, spans in spans_df.collect()
        for span in spans
        if span.kind == "identifier"
    )


def test_sample_matches_reference_rules(spark, sample_dir):
    assert_matches_reference_rules(spark, sample_dir)


def test_random_fragments_and_edge_cases_match_reference_rules(
    spark, no_broadcast, tmp_path
):
    fragments = [
        *" .-+@(_\n",
        "é",
        "\U0001f600",
        "a",
        "b.example",
        "x@y.example",
        "0",
        "7",
        "255",
        "256",
    ]
    fragments += [
        "1.2.3",
        "010.0.0.0255",
        "4111 1111 1111 1111",
        "4111-1111",
        "+1 (202) 555-0143",
    ]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for n in range(10, 1500)
    ]
    assert_matches_reference_rules(
        spark, write_corpus(tmp_path, rows + edge_case_rows())
    )


def test_handles_empty_table(spark, tmp_path):
    assert_matches_reference_rules(spark, write_corpus(tmp_path, []))


def test_long_runs_and_many_matches_take_linear_time(spark, tmp_path):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000,
        "1.2.3.4 x " * 20_000,
    ]
    spans_df = personal_data_spans(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )
    assert [row[1:3] for row in sorted_rows(spans_df)] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 0),
        (0, 20_000),
    ]


def test_bootstrap_iteratively_discovers_identifiers_from_shared_contexts(spark):
    local_numbers = [f"555-01{n:02}" for n in range(15)]
    texts = [f"Please call me at +1 202 555 01{n:02} today" for n in range(60)]
    texts += [f"so call me at {number}, thanks" for number in local_numbers]
    texts += [
        f"Our hotline: {number}" for number in [*local_numbers, "(020) 7946 0018"]
    ]
    texts += [
        "\U0001f600 555-0100 in no context",
        *(f"invoice {n}000000 is due" for n in range(30)),
    ]
    first_iteration = [
        (number, "phone") for number in [*local_numbers, *local_numbers, "555-0100"]
    ]
    assert discovered(spark, texts, bootstrap=BootstrapConfig(iterations=1)) == sorted(
        first_iteration
    )
    assert discovered(spark, texts) == sorted(
        [*first_iteration, ("(020) 7946 0018", "phone")]
    )


def test_bootstrap_learns_from_custom_seeds_but_not_from_one_repeated_value(spark):
    member_ids = [f"MB-{n:05}" for n in range(10)]
    texts = [f"member number {number}" for number in member_ids]
    texts += ["written by a@b.example"] * 50 + ["written by user12345"]
    seeds = [
        *(("member", number) for number in member_ids[:8]),
        (None, "x"),
        ("member", None),
    ]
    identifiers = discovered(
        spark, texts, seeds=spark.createDataFrame(seeds, "kind string, value string")
    )
    assert identifiers == [(number, "member") for number in member_ids]
