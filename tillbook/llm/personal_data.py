"""Detect personal data (PII) using regex rules and context patterns learned from their matches.

Rules match email addresses, IP addresses, card numbers and international phone numbers. The matched
values seed a bootstrapping process based on Agichtein and Gravano's Snowball (2000). The words
around each candidate identifier are its *patterns*, forming a bipartite graph of patterns and
values. A pattern's confidence comes from the values it co-occurs with, and high-confidence patterns
propagate it to their other values. For example, "call me at" is learned from +1 202 555 0143 and
then detects 555-0199, which no rule matches; that number's contexts can in turn yield new patterns.
Uses only built-in Spark SQL functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import let, positions, prefix_scan
from tillbook.llm.documents import text_or_empty
from tillbook.operators.joins import join_lookups
from tillbook.storage.workspace import materialize

DISCOVERED_KIND = "identifier"

_SPANS_TYPE = "array<struct<start:int, end:int, kind:string, resembles:string, confidence:double>>"
_CONTEXT_CHARS = 64
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Matches grouped digits, or a word of six or more characters containing a digit or @.
_IDENTIFIER = (
    r"(?<![\p{L}\w.%+@-])(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,24}+(?![\w@:])"
    r"|(?=[\w.%+-]*[0-9@])\w[\w.%+:@-]{4,}\w)"
)
# Long hexadecimal strings are often access keys, but may be checksums. They are used as seeds, but
# are only reported if a high-confidence pattern matches them.
_ACCESS_KEY = r"^[0-9a-f]{32,}$"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    """Return whether the string has 16 to 19 digits and passes the Luhn check."""

    def add_weighted_digit(acc: Column, position: Column) -> Column:
        digit = F.substring(digits, -position, 1).cast("int") * (2 - position % 2)
        return acc + F.when(digit > 9, digit - 9).otherwise(digit)

    checksum = F.aggregate(positions(F.length(digits)), F.lit(0), add_weighted_digit)
    return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)


# Maps each kind to its regex and validator. The lookbehinds and possessive quantifiers do not
# affect the matches; they prevent quadratic runtime and stack overflows on long character runs.
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: let(_extract_digits(value), _is_card_number),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping context patterns.

    A pattern's confidence for a kind is the total confidence of its values of that kind, divided by
    (distinct value count + ``doubt``). ``doubt`` is a smoothing term that prevents a pattern from
    being accepted on a few coincidental matches.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    doubt: float = 3.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by position and empty if none match.

    A span has ``start`` and ``end`` (zero-based code points, end exclusive), ``kind``,
    ``resembles`` and ``confidence``. Each rule independently returns its leftmost non-overlapping
    matches that pass validation. Every mention of a discovered value that overlaps no rule match
    becomes a ``DISCOVERED_KIND`` span, with ``resembles`` set to the kind whose patterns found it.
    ``seeds`` can supply extra examples (``kind``, ``value``), such as known account numbers.

    Null text has no spans, and long texts are not truncated. Rows with null or duplicate ids are
    all returned, but duplicates add no weight during bootstrapping. Other columns are ignored.
    """
    scanned = materialize(_scan_documents(docs), "mentions")
    mentions = scanned.select("number", F.inline("mentions"))
    all_seeds = (
        scanned.select(F.inline("ruled"))
        .select("kind", "value")
        .union(
            mentions.where(F.col("value").rlike(_ACCESS_KEY)).select(
                F.lit("key"), "value"
            )
        )
    )
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("kind", "value").dropna())
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value")
    identifiers = discover_identifiers(edges, all_seeds, bootstrap)
    span = F.struct("start", "end", F.lit(DISCOVERED_KIND), "kind", "confidence")
    discovered = (
        join_lookups(mentions.drop("patterns"), {"value": identifiers})
        .groupBy("number")
        .agg(F.collect_list(span).cast(_SPANS_TYPE).alias("discovered"))
    )
    rule_spans = F.transform(
        "ruled",
        lambda x: F.struct(x["start"], x["end"], x["kind"], x["kind"], F.lit(1.0)),
    )
    spans = F.concat(
        rule_spans.cast(_SPANS_TYPE),
        F.coalesce("discovered", F.array().cast(_SPANS_TYPE)),
    )
    return scanned.join(discovered, "number", "left").select(
        "doc_id", let(F.sort_array(spans), _drop_overlapping_spans).alias("spans")
    )


def discover_identifiers(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for values with a high-confidence pattern.

    ``edges`` has one (``pattern``, ``value``) row per co-occurrence, and ``seeds`` labels some
    values with a ``kind``. Each value takes the kind and confidence of its highest-scoring pattern.
    """
    edges = materialize(edges.distinct(), "edges")
    n_values = F.col("count")
    # Prune patterns with too few values to reach the threshold even if all of them are seeds.
    pattern_counts = edges.groupBy("pattern").count()
    pattern_counts = pattern_counts.where(
        n_values / (n_values + bootstrap.doubt) >= bootstrap.min_confidence
    )
    edges = materialize(join_lookups(edges, {"pattern": pattern_counts}), "edges")
    seeds = seeds.groupBy("value").agg(
        F.max("kind").alias("kind"), F.lit(1.0).alias("confidence")
    )
    seeds = materialize(seeds, "seeds")
    discovered = seeds.limit(0)
    for _ in range(bootstrap.iterations):
        labelled_values = _select_most_confident(seeds.union(discovered))
        # Sum as decimals so that row order cannot affect whether a pattern meets the threshold.
        support = F.sum(F.col("confidence").cast("decimal(8,7)")).cast("double")
        patterns = (
            join_lookups(edges, {"value": labelled_values})
            .groupBy("pattern", "kind")
            .agg((support / (F.max("count") + bootstrap.doubt)).alias("confidence"))
            .where(F.col("confidence") >= bootstrap.min_confidence)
        )
        discovered = materialize(
            _select_most_confident(join_lookups(edges, {"pattern": patterns})), "values"
        )
    return discovered


def _select_most_confident(values: DataFrame) -> DataFrame:
    best = values.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Extract each row's rule matches and candidate identifiers in a single pass."""
    # Every match requires a digit or @, so one search is enough to skip texts that have neither.
    text = F.when(text_or_empty().rlike("[0-9@]"), F.col("text")).otherwise("")

    def scan_text(text: Column) -> Column:
        rule_spans = F.concat(*(_find_rule_spans(text, kind) for kind in RULES))
        mentions = F.transform(_find_matches(text, _IDENTIFIER), _add_context_patterns)
        return F.struct(rule_spans.alias("ruled"), mentions.alias("mentions"))

    scanned = docs.select("doc_id", F.inline(F.transform(F.array(text), scan_text)))
    return scanned.withColumn("number", F.monotonically_increasing_id())


def _find_rule_spans(text: Column, kind: str) -> Column:
    pattern, is_valid = RULES[kind]
    valid_matches = F.filter(
        _find_matches(text, pattern), lambda match: is_valid(match["value"])
    )
    return F.transform(
        valid_matches, lambda match: _to_span(match, F.lit(kind).alias("kind"))
    )


def _add_context_patterns(match: Column) -> Column:
    """Add context patterns to a match: one to three words before, two after, and one each side."""

    def build_patterns(context: Column) -> Column:
        prev3, prev2, prev1 = (
            F.try_element_at(context[0], F.lit(i)) for i in (-3, -2, -1)
        )
        next1, next2 = (F.try_element_at(context[1], F.lit(i)) for i in (1, 2))
        placeholder, space = F.lit(" _ "), F.lit(" ")
        # ``concat`` returns null if a word is missing, so incomplete patterns are dropped.
        return F.array_compact(
            F.array(
                F.concat(prev1, placeholder),
                F.concat(prev2, space, prev1, placeholder),
                F.concat(prev3, space, prev2, space, prev1, placeholder),
                F.concat(prev1, placeholder, next1),
                F.concat(placeholder, next1, space, next2),
            )
        )

    context_chars = F.lit(_CONTEXT_CHARS)
    sides = F.right(match["before"], context_chars), F.left(
        match["after"], context_chars
    )
    words = F.array(
        *(F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0) for side in sides)
    )
    return _to_span(match, let(words, build_patterns).alias("patterns"))


def _to_span(match: Column, extra_field: Column) -> Column:
    return F.struct(
        *(match[name].alias(name) for name in ("start", "end", "value")), extra_field
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end``, ``value`` and the text ``before`` and ``after`` it.

    Spark returns the matches and the gaps between them; offsets come from their cumulative length.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _drop_overlapping_spans(spans: Column) -> Column:
    """Drop discovered spans that overlap another span (always a rule's). Expects sorted input."""

    def filter_spans(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            overlaps = (F.get(running_max_end, i - 1) > span["start"]) | (
                F.get(spans, i + 1)["start"] < span["end"]
            )
            return (span["kind"] != DISCOVERED_KIND) | ~overlaps.eqNullSafe(True)

        return F.filter(spans, should_keep)

    return let(prefix_scan(spans["end"], F.greatest), filter_spans)
