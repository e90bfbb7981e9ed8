"""``python -m tillbook.llm JOB --data FOLDER``: run one job on a directory of corpus tables."""

import argparse
import sys
from collections.abc import Sequence

from tillbook.cli import add_jobs, run_in_new_session
from tillbook.llm import queries

JOBS = (
    queries.page_main_texts,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.document_licenses,
    queries.exact_duplicate_groups,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.formatted_conversations,
    queries.packed_pieces,
    queries.stored_tokens,
)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    parser = argparse.ArgumentParser(
        "tillbook.llm", description="Prepare text for training."
    )
    add_jobs(parser, JOBS)
    return parser.parse_args(argv)


if __name__ == "__main__":
    sys.exit(run_in_new_session(parse_arguments()))
