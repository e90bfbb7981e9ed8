"""Test the toxicity model on held-out labels. The toxic terms are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.shops import read_table
from tillbook.llm.cues import CueCounts
from tillbook.llm.queries import toxicity_scores
from tillbook.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    drop_toxic,
    fit,
    train_toxicity,
)


def make_toxic_text(seed: int) -> str:
    suffixes = "ish", "ing", "ous", "er", "ed", "y"
    return f"{prose(seed, 40)} zorgh{suffixes[seed % 6]}, {prose(-seed, 9)} Blixt!"


def train(spark, partitions: int) -> ToxicityModel:
    """Train in several blocks on 40 of the 200 toxic texts in 1,500 rows (a third identical)."""
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else prose(n, 50)) for n in range(1000)
    ]
    positive_df = documents(spark, [*rows[:300:5], rows[0], (None, None)], partitions)
    unlabelled_df = documents(
        spark, rows + rows[1:2] * 490 + edge_case_rows(), partitions
    )
    config = ToxicityTrainingConfig(max_examples=40, block_rows=400)
    return train_toxicity(
        with_conflicting_columns(positive_df), unlabelled_df, 2 / 15, config
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return train(spark, partitions=3)


def test_model_is_independent_of_input_partitioning(spark, model):
    assert train(spark, partitions=7).weights == pytest.approx(model.weights, rel=1e-9)


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(large_dir, "labels")}
    scored = toxicity_scores(spark, large_dir).collect()
    assert len(scored) == len(read_table(large_dir, "documents"))
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives = predictions_and_labels.count((1, 1))
    assert (
        true_positives / (true_positives + predictions_and_labels.count((1, 0))) > 0.97
    )
    assert (
        true_positives / (true_positives + predictions_and_labels.count((0, 1))) > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows = [(n, make_toxic_text(n) if n % 5 == 0 else prose(n, 50)) for n in range(300)]

    def compute_scores(held_out_label: int | None) -> list[tuple]:
        is_held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(300)]
        labels = [
            (n, held_out_label if is_held_out[n] else int(n % 5 == 0))
            for n in range(300)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), rows, [*labels, (None, 1)]
        )
        return sorted_rows(toxicity_scores(spark, data_dir))

    baseline = compute_scores(None)
    assert baseline == compute_scores(1)
    assert [doc_id for doc_id, *_, predicted in baseline if predicted] == list(
        range(0, 300, 5)
    )


def test_drops_unseen_inflections_and_keeps_clean_edge_case_rows(spark, model):
    toxic = [
        (100, f"{prose('new', 30)} ZORGHLY zorghness blixt"),
        (101, make_toxic_text(1001)),
    ]
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows() + toxic))
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(
        edge_case_rows()
    )


def test_long_text_is_not_truncated_and_null_scores_as_empty(spark, model):
    long_text = prose("long", 20_000)
    docs_df = documents(
        spark,
        list(enumerate([None, "", long_text, long_text + " zorghish blixt" * 20])),
    )
    null_score, empty_score, clean_score, toxic_score = (
        row[1]
        for row in sorted_rows(docs_df.select("doc_id", model.score(F.col("text"))))
    )
    assert null_score == empty_score < 0.3 and clean_score < 0.3 and toxic_score > 0.7


def test_estimated_risk_on_clean_text_stays_non_negative():
    """Each positive example has a unique feature, so overfitting would give a risk of -prior."""

    def make_cue_counts(cues: list[list[int]]) -> CueCounts:
        columns = {"cues": cues, "counts": [[3] * len(doc_cues) for doc_cues in cues]}
        arrays = {
            name: pa.array(values, pa.list_(pa.int32()))
            for name, values in columns.items()
        }
        return CueCounts.from_table(pa.table({"n_words": [0] * len(cues)} | arrays))

    toxic = make_cue_counts([[n] for n in range(20)])
    unlabelled = make_cue_counts([[]] * 200)
    weights = fit(
        toxic, unlabelled, np.ones(200), 0.3, np.ones(20), ToxicityTrainingConfig()
    )
    mean_toxic_score = np.mean(
        1 / (1 + np.exp(-weights[:20] * np.log(4) - weights[-1]))
    )
    assert 1 / (1 + np.exp(-weights[-1])) - 0.3 * mean_toxic_score == pytest.approx(
        0, abs=0.02
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_scores_default_to_prior_without_labels(spark, tmp_path, rows):
    scored = toxicity_scores(spark, write_corpus(tmp_path, rows)).collect()
    assert [(row.score, row.predicted) for row in scored] == [(0.5, 0)] * len(rows)
    assert None not in {row.held_out for row in scored}


def test_scores_default_to_prior_without_unlabelled_data(spark):
    positive_df = documents(spark, [(n, make_toxic_text(n)) for n in range(30)])
    model = train_toxicity(positive_df, documents(spark, []), 0.25)
    assert positive_df.select(model.score(F.col("text"))).first()[0] == pytest.approx(
        0.25
    )
