"""Tests for license detection on known notices and against a brute-force reference."""

import random
import textwrap

import pytest

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    WORDS,
    documents,
    edge_case_rows,
    prose,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.shops import read_table
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.queries import document_licenses

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def scan(spark, texts: list[str], *options) -> list[list]:
    result_df = scan_licenses(documents(spark, list(enumerate(texts))), *options)
    return [matches for _, matches in sorted_rows(result_df)]


def test_sample_licenses_match_known_notices(spark, sample_dir):
    expected = [
        (
            row["doc_id"],
            ",".join(
                sorted(
                    name for notice, name in NOTICES.items() if notice in row["text"]
                )
            ),
        )
        for row in read_table(sample_dir, "documents")
    ]
    result_df = document_licenses(spark, sample_dir)
    assert sorted_rows(result_df.select("doc_id", "licenses")) == sorted(expected)
    assert not uses_python_workers(result_df)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_each_embedded_template_matches_only_its_own_license(spark):
    texts = [
        f"{prose(1, 30)}\n{textwrap.fill(template.text.upper(), 50)}\n{prose(2, 30)}"
        for template in TEMPLATES
    ]
    actual = [
        [(match.license, match.dice) for match in matches]
        for matches in scan(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in TEMPLATES]


def test_detects_variants_and_ignores_near_misses(spark):
    bsd = max(
        (template.text for template in TEMPLATES if template.license == "BSD-3-Clause"),
        key=len,
    )
    cases = {
        bsd.replace("the copyright holder", "Norland Ltd").replace("1.", "*"): [
            "BSD-3-Clause"
        ],
        "distributed under the Apache Licence v2.0": ["Apache-2.0"],
        "All rights reserved. Code under the MIT license.": [
            "MIT",
            "All-Rights-Reserved",
        ],
        "Released under the Norland License.": [],
        "They studied at MIT and have a driving license.": [],
        bsd[: len(bsd) // 2]: [],
    }
    actual = [
        [match.license for match in matches] for matches in scan(spark, list(cases))
    ]
    assert actual == list(cases.values())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng, template_words = random.Random(1), WORDS[:12]
    template_bigrams = set(zip(template_words, template_words[1:]))

    def compute_max_dice(words: list[str]) -> float:
        bigrams = list(zip(words, words[1:]))
        windows = [
            bigrams[i : i + 11]
            for i, bigram in enumerate(bigrams)
            if bigram in template_bigrams
        ]
        return max(
            2 * len(template_bigrams & set(window)) / (11 + len(set(window)))
            for window in [bigrams, *windows]
        )

    def perturb_template() -> list[str]:
        words = [word for word in template_words if rng.random() > 0.1]
        position = rng.randrange(len(words))
        words[position:position] = rng.choices(WORDS, k=rng.randrange(3))
        return words + WORDS[50 : rng.randint(45, 60)]

    texts = [perturb_template() for _ in range(200)]
    results = scan(
        spark,
        list(map(" ".join, texts)),
        [LicenseTemplate("own", "any", " ".join(template_words))],
        threshold,
    )
    expected = [
        [dice] if dice >= threshold else [] for dice in map(compute_max_dice, texts)
    ]
    assert [[match.dice for match in matches] for matches in results] == expected
    assert [] in expected and any(expected)


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*edge_case_rows(), (9, prose("long", 150_000) + " all rights reserved")]
    results = sorted_rows(
        scan_licenses(with_conflicting_columns(documents(spark, rows)))
    )
    assert [matches for _, matches in results[:-1]] == [[]] * len(edge_case_rows())
    assert results[-1][1] == [
        ("All-Rights-Reserved", "proprietary", 1.0, 150_001, 150_003)
    ]
    assert scan(spark, []) == []
    assert scan(spark, ["All rights reserved."], []) == [[]]
