"""Filter and deduplicate a small subset of a corpus without shuffling the remaining documents."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cap the Bloom filter at 2**20 64-bit words to bound its broadcast size regardless of the input.
_BLOOM_WORD_INDEX_BITS = 20


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def document_key() -> Column:
    """Hash id and text into a ``key`` that distinguishes documents with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat(doc_id, F.lit(":"), text_or_empty())).alias("key")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` may occur in ``keys_df``, and definite non-matches.

    Uses a fixed-size Bloom filter, so ``df`` is not shuffled. The false positive rate is 0.1% at
    one million keys, 6% at ten million and nearly 100% from a hundred million. Use an exact join on
    the first DataFrame to remove false positives.
    """
    key_hash = F.xxhash64(column)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_INDEX_BITS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_set = (bitmap["_word"] == word_index) & (
        F.bitwise_not(bitmap["_bits"]).bitwiseAND(mask) == 0
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def sample_by_hash(df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Sample one row for each of the ``max_rows`` lowest-hashing values of ``column``.

    The sample is reproducible. Only hashes are collected to find the cutoff, never full rows.
    """
    key_hash = F.xxhash64(column)
    lowest_hashes = (
        df.select(key_hash.alias("hash")).distinct().orderBy("hash").limit(max_rows)
    )
    (cutoff,) = lowest_hashes.agg(F.max("hash")).first()
    return df.where(key_hash <= cutoff).dropDuplicates([column])


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove the documents listed in ``rejected`` by ``doc_id`` and ``key``."""
    candidates, unaffected = split_by_bloom_filter(docs, rejected, "doc_id")
    keys = rejected.select(F.col("key").alias("_rejected"))
    return unaffected.union(
        candidates.join(keys, document_key() == keys["_rejected"], "left_anti")
    )


def deduplicate_groups(docs: DataFrame, group_members: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per duplicate group.

    ``group_members`` has ``doc_id``, ``key`` and ``kept`` for the members of all groups of two or
    more rows. Among rows with the same id and text, the one whose JSON form sorts first is kept.
    """
    candidates, unaffected = split_by_bloom_filter(docs, group_members, "doc_id")
    # Spark keeps only the first row per key in each task before shuffling for this window.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json("row"))
    )
    deduplicated = (
        candidates.select(F.struct("*").alias("row"), document_key())
        .withColumn("place", row_number)
        .where("place = 1")
        .join(
            group_members.where(~F.col("kept")).select("key").distinct(),
            "key",
            "left_anti",
        )
    )
    return unaffected.union(deduplicated.select("row.*"))
