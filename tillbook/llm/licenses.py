"""License detection using the Dice coefficient over word bigrams.

For bigram sets A and B with intersection size n, the coefficient is 2n / (|A| + |B|). It can reach
threshold t only if |A| and n are at least |B| t / (2 - t), and |A| is at most |B| (2 - t) / t. These
size bounds prune nearly all templates before scoring. Each remaining template is compared with the
full text and with every passage of the same length that starts with one of its bigrams, so a
one-line notice is found in a long document. The scan is one pass of built-in Spark SQL, with no
shuffle.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import let, positions
from tillbook.llm.documents import text_or_empty
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate

# A word, or a number without a trailing ".0".
_WORD = r"\p{L}++|[1-9][0-9]*+(?:\.[1-9][0-9]*+)?"
_COMPILED_TEMPLATES_TYPE = (
    "array<struct<license:string, family:string, bigrams:array<long>,"
    " length:int, least:int, most:int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return ``doc_id`` and the license ``matches`` for each row, highest score first.

    Each match has ``license``, ``family``, ``dice``, and the 1-based ``first_word`` and
    ``last_word`` of its passage. Its score is the shared bigram count times the Dice coefficient.
    Among overlapping matches only the highest scoring is kept, with ties going to the last by name.
    Texts without a license, including null and empty ones, have no matches. Long texts are not
    truncated, every input row produces an output row regardless of id, and other columns are ignored.
    """
    compiled = _compile_templates(docs.sparkSession, templates, threshold)

    def find_matches(bigrams: Column) -> Column:
        best = F.transform(
            _filter_candidate_templates(bigrams, compiled),
            lambda template: _find_best_passage(bigrams, template),
        )
        return F.sort_array(
            F.filter(best, lambda match: match["dice"] >= threshold), asc=False
        )

    license_matches = let(
        let(word_bigrams(text_or_empty()), find_matches), _drop_overlapping_matches
    )
    return docs.select("doc_id", license_matches.alias("matches"))


def word_bigrams(text: Column) -> Column:
    """Return the hashes of the text's word bigrams, in order.

    Case, punctuation and line breaks are ignored, and "licence", "https" and "v2.0" are normalized
    to "license", "http" and "version 2".
    """
    text = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    text = F.replace(text, F.lit("https:"), F.lit("http:"))
    text = F.regexp_replace(text, r"v(?:\. ?)?(?=[0-9])", " version ")

    def hash_bigrams(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        left_words = F.slice(words, 1, count)
        right_words = F.slice(words, 2, count)
        return F.zip_with(
            left_words, right_words, lambda left, right: F.xxhash64(left, right)
        )

    return let(F.regexp_extract_all(text, F.lit(_WORD), 0), hash_bigrams)


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: float
) -> Column:
    """Build a constant column with each template's bigrams, length and size bounds."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    texts = F.lit([template.text for template in templates]).cast("array<string>")
    (template_bigrams,) = (
        spark.range(1).select(F.transform(texts, word_bigrams)).first()
    )
    ratio = threshold / (2 - threshold)
    compiled = [
        {
            "license": template.license,
            "family": template.family,
            "bigrams": sorted(set(bigrams)),
            "length": len(bigrams),
            "least": math.ceil(round(len(set(bigrams)) * ratio, 9)),
            "most": math.floor(round(len(set(bigrams)) / ratio, 9)),
        }
        for template, bigrams in zip(templates, template_bigrams)
        if bigrams
    ]
    return F.from_json(F.lit(json.dumps(compiled)), _COMPILED_TEMPLATES_TYPE)


def _filter_candidate_templates(bigrams: Column, compiled: Column) -> Column:
    """Return the templates that share enough bigrams with the text to possibly match."""

    def filter_by_overlap(license_bigrams: Column) -> Column:
        return F.filter(
            compiled,
            lambda template: (F.size(license_bigrams) >= template["least"])
            & (
                F.size(F.array_intersect(template["bigrams"], license_bigrams))
                >= template["least"]
            ),
        )

    vocabulary = F.array_distinct(F.flatten(compiled["bigrams"]))
    return let(F.array_intersect(vocabulary, bigrams), filter_by_overlap)


def _find_best_passage(bigrams: Column, template: Column) -> Column:
    """Return the passage with the highest Dice coefficient within the template's size bounds."""

    def score_window(start: Column, length: Column) -> Column:
        def score_passage(passage: Column) -> Column:
            overlap = F.size(F.array_intersect(passage, template["bigrams"]))
            dice = 2 * overlap / (F.size(passage) + F.size(template["bigrams"]))
            return F.when(
                F.size(passage).between(template["least"], template["most"]),
                F.struct(
                    dice.alias("dice"),
                    overlap.alias("shared"),
                    start.alias("first_word"),
                    F.least(start + length, F.size(bigrams) + 1).alias("last_word"),
                ),
            )

        return let(F.array_distinct(F.slice(bigrams, start, length)), score_passage)

    def build_match(best: Column) -> Column:
        return F.struct(
            (best["shared"] * best["dice"]).alias("strength"),
            *(template[name].alias(name) for name in ("license", "family")),
            *(best[name].alias(name) for name in ("dice", "first_word", "last_word")),
        )

    starts = F.filter(
        positions(F.size(bigrams)),
        lambda pos: F.array_contains(template["bigrams"], F.element_at(bigrams, pos)),
    )
    passage_scores = F.transform(
        starts, lambda pos: score_window(pos, template["length"])
    )
    full_text_score = score_window(F.lit(1), F.size(bigrams))
    return let(
        F.array_max(F.concat(passage_scores, F.array(full_text_score))), build_match
    )


def _drop_overlapping_matches(matches: Column) -> Column:
    def has_no_stronger_overlap(match: Column, rank: Column) -> Column:
        return F.forall(
            F.slice(matches, 1, rank),
            lambda stronger: (stronger["last_word"] < match["first_word"])
            | (stronger["first_word"] > match["last_word"]),
        )

    return F.transform(
        F.filter(matches, has_no_stronger_overlap),
        lambda match: match.dropFields("strength"),
    )
