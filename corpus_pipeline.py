"""Pipeline that turns raw documents into packed training sequences.

The stages drop toxic documents, exact duplicates, near-duplicates and documents contaminated with
benchmark items, then pack the rest. Each stage consumes the full output of the previous one, and
all but the last preserve their input columns.

In every stage, null text is treated as an empty string, long text is never truncated, extra columns
have no effect regardless of their names, and empty input produces empty output. IDs may be null or
non-unique: the filters keep or drop duplicate rows together, and the deduplication stages keep one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.queries import (
    EXACT_DEDUP_CONFIG,
    TOXICITY_THRESHOLD,
    build_packing_plan,
    read_table,
    toxicity_model,
)
from tillbook.llm.toxicity import drop_toxic
from tillbook.storage.workspace import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the documents and labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs, EXACT_DEDUP_CONFIG)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_plan(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
