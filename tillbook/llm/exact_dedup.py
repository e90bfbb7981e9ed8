"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Only hashes are shuffled for the whole corpus. Texts are shuffled only if their hash is duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    document_key,
    deduplicate_groups,
    split_by_bloom_filter,
    text_or_empty,
)
from tillbook.operators.joins import join_counts, join_lookups
from tillbook.storage.workspace import materialize


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions can be forged, so dedup also compares bytes."""
    return F.unhex(F.md5(text))


@dataclass(frozen=True)
class ExactDedupConfig:
    """Settings for how texts are compared and which duplicate is kept.

    ``fold_ascii_case`` ignores case for A to Z only. The smallest id is kept, or the largest with
    ``keep_largest_id``. A null id is kept only if the group has no other id.
    """

    fold_ascii_case: bool = False
    keep_largest_id: bool = False
    content_hash: Callable[[Column], Column] = md5_bytes

    def content(self) -> Column:
        """Return the text normalized for comparison."""
        text = text_or_empty()
        if not self.fold_ascii_case:
            return text
        # ``lower`` is many times faster than ``translate``, but also folds non-ASCII letters.
        is_ascii = F.length(text) == F.octet_length(text)
        folded = F.translate(text, ascii_uppercase, ascii_lowercase)
        return F.when(is_ascii, F.lower(text)).otherwise(folded)


def find_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Null and empty texts form one group. Duplicate rows each count towards ``group_size``, and are
    all marked ``kept`` if they have the retained id. The digest always covers the full normalized
    text. Other columns are ignored, and empty input returns no rows.
    """
    unique_results, candidate_results = _group_duplicates(docs, config)
    return unique_results.unionByName(candidate_results.drop("key"))


def drop_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per text, even when entire rows are identical."""
    _, candidate_results = _group_duplicates(docs, config)
    duplicates = materialize(
        candidate_results.where("group_size > 1").distinct(), "copies"
    )
    # The retained id may appear with several case variants of the text, so break ties by key.
    retained_keys = (
        duplicates.where("kept")
        .groupBy("text_sha256", "keep_id")
        .agg(F.min("key").alias("key"))
    )
    resolved = duplicates.select("doc_id", "key").join(retained_keys, "key", "left")
    return deduplicate_groups(
        docs, resolved.withColumn("kept", F.isnotnull("text_sha256"))
    )


def _group_duplicates(
    docs: DataFrame, config: ExactDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return dedup results for rows proven unique by hash, and for the remaining candidates."""
    hashes = materialize(
        _add_content_hashes(docs, config).drop("key", "content"), "hashes"
    )
    duplicate_hashes = materialize(
        hashes.groupBy("hash").count().where("count > 1"), "repeated-hashes"
    )
    candidate_ids = (
        join_counts(hashes, duplicate_hashes, "hash", "left_semi")
        .select("doc_id")
        .distinct()
    )
    candidate_ids = materialize(candidate_ids, "member-ids")
    is_candidate = F.col("doc_id").eqNullSafe(F.col("member"))
    bloom_matches, _ = split_by_bloom_filter(
        docs.select("doc_id", "text"), candidate_ids, "doc_id"
    )
    candidates = bloom_matches.join(
        candidate_ids.toDF("member"), is_candidate, "left_semi"
    )
    unique_hashes = hashes.join(candidate_ids.toDF("member"), is_candidate, "left_anti")
    unique_results = unique_hashes.select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    return unique_results, _compare_bytes(
        materialize(_add_content_hashes(candidates, config), "members"), config
    )


def _add_content_hashes(docs: DataFrame, config: ExactDedupConfig) -> DataFrame:
    normalized_docs = docs.select(
        "doc_id", document_key(), config.content().alias("content")
    )
    content = F.col("content")
    return normalized_docs.withColumns(
        {"hash": config.content_hash(content), "text_sha256": F.sha2(content, 256)}
    )


def _compare_bytes(candidates: DataFrame, config: ExactDedupConfig) -> DataFrame:
    """Find the distinct texts per hash (almost always one) and join each candidate to its text."""
    id_agg = F.max if config.keep_largest_id else F.min
    distinct_texts = candidates.groupBy("hash", F.col("content").alias("original")).agg(
        id_agg("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (
        join_lookups(candidates, {"hash": distinct_texts})
        # Avoid ``==``, which would make the full text part of the shuffle key.
        .where(
            F.startswith("content", "original") & F.startswith("original", "content")
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
            "key",
        )
    )
