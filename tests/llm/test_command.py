"""Tests for the text jobs' command-line interface."""

from tests.comparison import sorted_rows
from tests.llm.corpus import write_corpus
from tillbook import cli
from tillbook.llm.__main__ import parse_arguments
from tillbook.llm.token_store import read_token_store


def test_job_writes_output_and_token_store(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(2, "two words"), (1, None)])
    options = (
        "--data",
        data_dir,
        "--target",
        f"{data_dir}/store",
        "--output",
        f"{data_dir}/report",
    )
    assert cli.run(spark, parse_arguments(["stored_tokens", *options])) == 0
    for stored_df in spark.read.parquet(f"{data_dir}/report"), read_token_store(
        spark, f"{data_dir}/store"
    ):
        assert sorted_rows(stored_df.select("doc_id", "start", "n_tokens")) == [
            (1, 0, 1),
            (2, 1, 3),
        ]
