"""Benchmark decontamination that also detects questions with altered numbers, names or units.

Texts are normalized to *templates*: lowercase words without punctuation, with numbers, names and
units replaced by typed placeholders (*slots*). Every sliding window of every document is hashed and
joined to the benchmark windows. Matches at the same offset form a document-item alignment, whose
slots are then checked for consistency: a re-parameterised question replaces every occurrence of a
value with the same new value.

Any word containing a capital letter is treated as a name. This is unreliable for re-cased text, so
each text also gets a second template that leaves names unmasked. Only built-in Spark SQL functions
are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import positions
from tillbook.llm.documents import (
    document_key,
    split_by_bloom_filter,
    text_or_empty,
    drop_rejected,
)
from tillbook.operators.joins import join_many_to_many
from tillbook.storage.workspace import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion half twice dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm km meter meters metre metres centimeter centimeters kilometer kilometers
    inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph cent cents dollar dollars euro euros yen rupee rupees percent degree degrees
""".split()

_TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``window`` tokens, each with at least half of its tokens unchanged, must
    cover ``min_tokens`` of the item, or all of a shorter item. Windows with changed slots count
    only if their alignment reaches ``min_consistency``, measured as the item's distinct slot values
    divided by the distinct (value, replacement) pairs. Items shorter than ``min_item_tokens`` are
    too generic to match reliably and are ignored.
    """

    window: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.8
    min_item_tokens: int = 5


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``n_items`` matched per row of ``docs``.

    ``item_id``, ``matched_tokens`` and ``changed_slots`` describe the longest match, and are null
    for a clean document. ``benchmark`` has ``item_id`` and ``text``; items are deduplicated by
    text, keeping the smallest id, and null or empty items match nothing.

    A null or empty document is clean, and a long one is searched in full. Every input row produces
    an output row, even if its id is null or duplicated. Ties in match length go to the largest item
    id. Other columns are ignored, and an empty benchmark leaves every document clean.
    """
    longest_match = F.max(F.struct("matched_tokens", "item_id", "changed_slots"))
    matches = leaks(docs, benchmark, rule).groupBy("key")
    matches = matches.agg(F.count("*").alias("n_items"), longest_match.alias("longest"))
    return (
        docs.select("doc_id", document_key())
        .join(materialize(matches, "leaks"), "key", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "longest.item_id",
            "longest.matched_tokens",
            "longest.changed_slots",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove documents that contain a ``benchmark`` item."""
    contaminated = leaks(docs, benchmark, rule).select("doc_id", "key")
    return drop_rejected(docs, materialize(contaminated, "leaks"))


def leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair.

    Columns: ``doc_id``, the document's ``key``, ``item_id``, ``item_tokens``, ``matched_tokens``
    and ``changed_slots``, which is 0 for a verbatim copy.
    """
    benchmark_windows = materialize(
        _build_benchmark_windows(benchmark, rule), "benchmark"
    )
    widths = [
        width
        for (width,) in benchmark_windows.select(F.size("item_words"))
        .distinct()
        .collect()
    ]
    templates = _build_templates(
        docs.select("doc_id", document_key(), text_or_empty().alias("text"))
    )
    doc_windows = _explode_windows(
        templates.withColumn("width", F.explode(F.lit(widths or [rule.window])))
    )
    candidates, _ = split_by_bloom_filter(
        doc_windows.drop("shape", "tokens"), benchmark_windows, "hash"
    )
    matches = join_many_to_many(
        materialize(candidates, "windows"), {"hash": benchmark_windows}
    )
    return _score_alignments(_merge_alignments(matches), rule)


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` and ``template``, in two rows: names unmasked and masked."""

    def mask_number_or_unit(word: Column) -> Column:
        is_number = (word < ":") | word.isin(
            NUMBER_WORDS
        )  # Digits sort before the colon.
        return F.when(is_number, NUMBER).when(word.isin(UNITS), UNIT).otherwise(word)

    def mask_name(token: Column, original: Column) -> Column:
        return F.when((token == original) | _is_slot(token), token).otherwise(NAME)

    return (
        texts.withColumn("written", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("typed", F.transform("words", mask_number_or_unit))
        .withColumn("named", F.zip_with("typed", "written", mask_name))
        .withColumn("template", F.explode(F.array("typed", "named")))
        .drop("text", "written", "typed", "named")
    )


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Emit each ``width``-token window with its start ``at``, ``shape``, ``hash`` and ``words``."""
    start, width = F.col("at"), F.col("width")
    window_template = F.slice("template", start, width)
    columns = {
        "hash": F.xxhash64(window_template),
        "shape": window_template,
        "tokens": F.size("words"),
        "words": F.slice("words", start, width),
    }
    window_starts = templates.withColumn(
        "at", F.explode(positions(F.size("words") - width + 1))
    )
    return window_starts.withColumns(columns).drop("template", "width")


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    templates = _build_templates(items.withColumn("item", F.xxhash64("text")))
    width = F.greatest(
        F.least(F.size("words"), F.lit(rule.window)), F.lit(rule.min_item_tokens)
    )
    return (
        _explode_windows(templates.withColumn("width", width))
        .withColumnsRenamed(
            {"at": "item_at", "words": "item_words", "tokens": "item_tokens"}
        )
        .distinct()
    )


def _merge_alignments(matches: DataFrame) -> DataFrame:
    """Merge matching windows into one alignment per document, item and offset.

    The sets collected for an alignment are bounded by the item's length.
    """
    unchanged = F.zip_with(
        "words", "item_words", lambda doc_word, item_word: doc_word == item_word
    )
    n_unchanged = F.size(F.array_remove(unchanged, False))
    pairs = F.posexplode(F.arrays_zip("shape", "item_words", "words")).alias(
        "step", "token"
    )
    tokens = matches.where(2 * n_unchanged >= F.size("words")).select("*", pairs)
    item_position = F.col("item_at") + F.col("step")
    binding = F.struct(
        F.col("token.item_words").alias("value"), F.col("token.words").alias("new")
    )
    offset = (F.col("at") - F.col("item_at")).alias("shift")
    return tokens.groupBy(
        "doc_id", "key", "item", "item_id", "item_tokens", offset
    ).agg(
        F.collect_set(item_position).alias("covered"),
        F.collect_set(
            F.when(F.col("words") == F.col("item_words"), item_position)
        ).alias("verbatim"),
        F.collect_set(F.when(_is_slot(F.col("token.shape")), binding)).alias(
            "bindings"
        ),
    )


def _score_alignments(alignments: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Check slot consistency per alignment and keep document-item pairs with enough coverage."""
    n_values = F.size(F.array_distinct("bindings.value"))
    consistent = F.coalesce(F.try_divide(n_values, F.size("bindings")), F.lit(1.0))
    consistent = consistent >= rule.min_consistency
    n_changed = F.size(F.filter("bindings", lambda slot: slot["value"] != slot["new"]))
    covered = F.when(consistent, F.col("covered")).otherwise(F.col("verbatim"))
    return (
        alignments.withColumn("changed", F.when(consistent, n_changed).otherwise(0))
        .withColumn("place", F.explode(covered))
        .groupBy("doc_id", "key", "item", "item_id", "item_tokens")
        .agg(
            F.size(F.collect_set("place")).alias("matched_tokens"),
            F.max("changed").alias("changed_slots"),
        )
        .where(
            F.col("matched_tokens") >= F.least("item_tokens", F.lit(rule.min_tokens))
        )
        .drop("item")
    )


def _is_slot(token: Column) -> Column:
    return token.startswith("<")
