"""Detect shared and near-duplicate names, which merge or split customers in reports by name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import plain_name
from tillbook.operators.joins import join_many_to_many, join_lookups
from tillbook.operators.pairs import generate_pairs
from tillbook.plans.counted import account_totals
from tillbook.session import estimate_num_partitions
from tillbook.storage.workspace import materialize

_SHORT_NAME_LENGTH = 64


def find_shared_names(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return names shared by multiple customer IDs with orders, with profit per ID and per name."""
    named_customers = customers.where(F.isnotnull("CustomerName"))
    accounts = materialize(
        account_totals(lines, named_customers, products), "name-profits"
    )
    shared_names = (
        accounts.groupBy("CustomerName")
        .agg(F.count("*").alias("Customers"), F.sum("Profit").alias("NameProfit"))
        .where(F.col("Customers") > 1)
    )
    return join_lookups(accounts, {"CustomerName": shared_names}).select(
        "CustomerName", "CustomerID", "Customers", "Profit", "NameProfit"
    )


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Return all name pairs whose normalized forms have an edit ``Distance`` of 0 or 1.

    Blocking on wildcard patterns avoids a cross join: only names that share a pattern are compared,
    and a shared pattern implies a match. The cost per name is linear in its length, and pair
    generation for skewed patterns is distributed across tasks.
    """
    names = customers.select(F.col("CustomerName").alias("Name")).dropna().distinct()
    normalized = materialize(
        names.withColumn("Form", plain_name("Name")), "plain-names"
    )
    spellings = normalized.where(F.col("Form") != "").withColumn(
        "Id", F.xxhash64("Form")
    )
    duplicate_ids = spellings.groupBy("Id").count().where(F.col("count") > 1)
    candidates = _find_candidate_pairs(spellings).union(
        duplicate_ids.select("Id", "Id")
    )
    left = spellings.toDF("LeftName", "LeftForm", "LeftId")
    right = spellings.toDF("RightName", "RightForm", "RightId")
    # Repartition by name to avoid skew when one normalized form has many spellings.
    left_candidates = join_many_to_many(
        left, {"LeftId": materialize(candidates, "name-links")}
    )
    return (
        join_many_to_many(
            left_candidates.repartition(estimate_num_partitions(left), "LeftName"),
            {"RightId": right},
        )
        .where(
            (F.col("LeftId") != F.col("RightId"))
            | (F.col("LeftName") < F.col("RightName"))
        )
        .select(
            F.least("LeftName", "RightName").alias("NameA"),
            F.greatest("LeftName", "RightName").alias("NameB"),
            _bounded_edit_distance("LeftForm", "RightForm").alias("Distance"),
        )
        .where(F.col("Distance") >= 0)
    )


def _bounded_edit_distance(left_col: str, right_col: str) -> Column:
    """Return the Levenshtein distance between two string columns, or -1 if it exceeds 1.

    Spark's built-in takes quadratic time, so long strings are first shortened by repeatedly
    removing the half they have in common.
    """

    def strip_common_half(pair: Column, _: Column) -> Column:
        half_length = F.shiftright(F.length(pair[0]), 1)
        suffixes = F.transform(pair, lambda text: F.substr(text, half_length + 1))
        prefixes = F.transform(
            pair, lambda text: F.left(text, F.length(text) - half_length)
        )
        return (
            F.when(
                F.left(pair[0], half_length) == F.left(pair[1], half_length), suffixes
            )
            .when(
                F.right(pair[0], half_length) == F.right(pair[1], half_length), prefixes
            )
            .otherwise(pair)
        )

    iterations = F.array_repeat(
        F.lit(0), F.log2(F.length(left_col) / _SHORT_NAME_LENGTH).cast("int")
    )
    return F.aggregate(
        iterations,
        F.array(left_col, right_col),
        strip_common_half,
        lambda pair: F.levenshtein(pair[0], pair[1], 1),
    )


def _find_candidate_pairs(spellings: DataFrame) -> DataFrame:
    """Return ``LeftId`` and ``RightId`` for normalized names that share a wildcard pattern."""
    patterns = materialize(_hash_wildcard_patterns(spellings), "name-patterns")
    shared_patterns = patterns.groupBy("Pattern").count().where(F.col("count") > 1)
    block_members = join_lookups(patterns, {"Pattern": shared_patterns})
    pairs = generate_pairs(block_members, "Pattern", "Id", F.col("count"))
    return pairs.select(
        F.col("A").alias("LeftId"), F.col("B").alias("RightId")
    ).distinct()


def _hash_wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Return the ``Id`` of each distinct ``Form`` with one row per wildcard pattern hash.

    A pattern substitutes or inserts ``*`` at one position: "ann" and "anna" share "ann*". Its hash
    is the XOR of its (letter, position) hashes, so all of a form's pattern hashes can be derived
    from two running XORs without building the pattern strings. A hash collision can only add a
    false positive, which the caller's exact distance check filters out.
    """
    forms = spellings.select("Id", F.hash("Form").alias("Check"), "Form").repartition(
        "Id"
    )
    # Append a sentinel so the insertion point after the last letter gets its own row.
    letters = F.posexplode(F.split(F.concat("Form", F.lit("$")), "")).alias(
        "At", "Letter"
    )
    running_window = Window.partitionBy("Id", "Check").orderBy("At")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shift_delta = F.expr("xxhash64(Letter, At) ^ xxhash64(Letter, At + 1)")
    hashes = {
        "InPlace": F.bit_xor(F.xxhash64("Letter", "At")).over(full_window),
        "AllMoved": F.bit_xor(F.xxhash64("Letter", F.col("At") + 1)).over(full_window),
        "MovedBack": F.bit_xor(shift_delta)
        .over(running_window)
        .bitwiseXOR(shift_delta),
    }
    substitution_hash = F.expr("InPlace ^ xxhash64(Letter, At) ^ xxhash64('*', At)")
    insertion_hash = F.expr("AllMoved ^ MovedBack ^ xxhash64('*', At)")
    return (
        forms.distinct()
        .select("Id", "Check", letters)
        .withColumns(hashes)
        .select(
            "Id", F.explode(F.array(substitution_hash, insertion_hash)).alias("Pattern")
        )
    )
