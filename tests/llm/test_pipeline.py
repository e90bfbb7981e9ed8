"""Test that each pipeline stage drops the rows it targets. The toxic terms are made-up words."""

import pytest

import corpus_pipeline
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    replace_words,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm.queries import read_table
from tillbook.storage.workspace import materialize


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    benchmark_text = prose("item", 30)
    clean = [(n, prose(n, 100)) for n in range(100, 400)]
    toxic = [
        (n, f"{prose(n, 50)} zorgh {prose(-n, 20)} blixt") for n in range(400, 460)
    ]
    dropped_by_stage = {
        "toxicity": toxic,
        "exact_dedup": [
            (50, clean[0][1].upper()),
            (1, None),
            (None, None),
            edge_case_rows()[4],
        ],
        "near_dedup": [(500, replace_words(clean[1][1], [40], "near")), (3, " \n\t")],
        "decontamination": [(600, f"{prose(600, 80)} {benchmark_text}")],
    }
    rows = [
        *clean,
        *toxic,
        *edge_case_rows(),
        *(dropped_by_stage[name][0] for name in list(dropped_by_stage)[1:]),
    ]
    labels = [(n, int(n >= 400)) for n in range(100, 460, 2)]
    data_dir = write_corpus(tmp_path, rows, labels, [(1, benchmark_text)])

    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert filtered_df.columns == docs_df.columns
        assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(
            rows
        ), name
        docs_df = filtered_df
    first_pieces_df = (
        packing_stage(spark, docs_df, data_dir).where("piece = 0").select("doc_id")
    )
    assert sorted_rows(first_pieces_df) == sorted_rows(row[:1] for row in rows)


@pytest.mark.parametrize(
    ("rows", "kept"), [([], []), ([(1, "a"), (2, "A"), (3, "b")], [(2,), (3,)])]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows, kept):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    assert sorted_rows(pieces_df.select("doc_id")) == kept
