"""Select *cues* for a text class: the words, prefixes and suffixes that distinguish it.

Candidate features come from a bounded set of examples, and their background rates from the full
corpus. Prefixes and suffixes let a cue match a word's inflections and compounds in any
space-delimited language.
"""

from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    BATCH_BYTES,
    Batches,
    hash_strings,
    map_batches,
    splitmix64,
    lengths_to_offsets,
    slices,
    split_words,
    string_bytes,
)

_AFFIX_BYTES = (4, 5, 6, 7, 8)
_PUNCTUATION = punctuation + "¡¿«»‘’“”„…–—"
_NO_FEATURE = 0
# Occurrences of a cue within one example add no further evidence beyond this count.
_MIN_INFORMATIVE_REPEATS = 4


@dataclass(frozen=True)
class CueSelectionConfig:
    """Cue selection thresholds and model size limits.

    Candidates are the ``max_candidates`` features with the highest document frequency in the
    examples. A candidate's evidence is the log-likelihood ratio of its rate in the examples against
    its rate in the corpus. It must reach ``min_evidence`` even when each example's support is
    capped at ``cues_per_example`` full-weight cues, so that the rare words of a heavily duplicated
    text do not all become cues.
    """

    max_candidates: int = 1 << 18
    max_cues: int = 2048
    min_evidence: float = 5.0
    cues_per_example: int = 8


class CueCounts(NamedTuple):
    """Sparse matrix of (``text``, ``cue``, ``count``) entries, plus ``n_words`` for each text."""

    n_words: np.ndarray
    text: np.ndarray
    cue: np.ndarray
    count: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "CueCounts":
        """Build from an Arrow table of ``cue_counts`` output."""
        lengths = pc.list_value_length(table["cues"]).to_numpy()
        flat_columns = (
            pc.list_flatten(table[name]).to_numpy() for name in ("cues", "counts")
        )
        return cls(
            table["n_words"].to_numpy(),
            np.repeat(np.arange(len(table)), lengths),
            *flat_columns
        )


def find_cues(
    examples: DataFrame, corpus: DataFrame, prior: float, config: CueSelectionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cue hashes, strongest first, and each cue's fraction of in-class occurrences.

    Both DataFrames must have a non-null ``text``. ``prior`` is the class's share of the corpus.
    """
    candidates = _find_candidate_features(examples, config.max_candidates)
    if candidates.empty:
        return np.empty(0, np.int64), np.empty(0)
    corpus_counts = _count_feature_occurrences(
        corpus, candidates.index.to_numpy()
    ).reindex(candidates.index, fill_value=0)
    example_rate, corpus_rate = (
        freqs / freqs[_NO_FEATURE] for freqs in (candidates.uses, corpus_counts + 1)
    )
    ratio = (example_rate / corpus_rate).clip(1, 1 / prior)
    candidates = candidates.assign(
        purity=prior * ratio, surprise=np.log(ratio) - 1 + 1 / ratio
    )
    capped_counts = np.minimum(
        candidates.uses, _MIN_INFORMATIVE_REPEATS * candidates.texts
    )
    evidence = np.sqrt(candidates.texts * capped_counts) * candidates.surprise
    top_features = candidates.loc[
        evidence[evidence >= config.min_evidence].nlargest(config.max_cues).index
    ]

    counts = CueCounts.from_table(
        cue_counts(examples, top_features.index.to_numpy()).toArrow()
    )
    weights = np.minimum(
        config.cues_per_example / np.bincount(counts.text)[counts.text], 1
    )
    weights *= np.sqrt(np.minimum(counts.count, _MIN_INFORMATIVE_REPEATS))
    cues = top_features[
        np.bincount(counts.cue, weights, len(top_features)) * top_features.surprise
        >= config.min_evidence
    ]
    return cues.index.to_numpy(), cues.purity.to_numpy()


def cue_counts(texts: DataFrame, cues: np.ndarray) -> DataFrame:
    """Return ``n_words``, cue indices (``cues``) and their ``counts`` per non-null ``text``."""

    def count_batches(batches: Batches) -> Batches:
        cue_index = pd.Index(cues)
        for batch in batches:
            n_words, text_ids, *flat_columns = count_cues(batch["text"], cue_index)
            offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(batch)))
            list_columns = (
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in flat_columns
            )
            yield pa.record_batch(
                [n_words, *list_columns], ["n_words", "cues", "counts"]
            )

    schema = "n_words long, cues array<int>, counts array<int>"
    return map_batches(texts.select("text"), "text", count_batches, schema)


def count_cues(texts: pa.Array, cues: pd.Index) -> CueCounts:
    """Count cues per text, attributing each word to its strongest matching cue, if any."""
    words = split_words(texts)
    features = _hash_features(words.vocabulary)
    # Features that are not cues get index -1, which sorts after all cues when viewed as unsigned.
    ranks = cues.get_indexer(features.ravel()).reshape(features.shape).view(np.uint64)
    cue_ids = ranks.min(axis=1).view(np.int64)[words.places]
    match_positions = np.flatnonzero(cue_ids >= 0)
    text_ids = np.searchsorted(np.cumsum(words.counts), match_positions, side="right")
    pairs, counts = np.unique(
        text_ids << 32 | cue_ids[match_positions], return_counts=True
    )
    return CueCounts(
        words.counts.astype(np.int64), pairs >> 32, pairs & 0xFFFFFFFF, counts
    )


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word: hashes of the word and of the prefixes and suffixes that fit it."""
    words = pc.utf8_trim(vocabulary, _PUNCTUATION)
    content, offsets = string_bytes(words)
    padded = np.pad(content, 8)
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    prefixes = byte_windows[offsets[:-1] + 8]
    suffixes = byte_windows[offsets[1:]]
    lengths = np.diff(offsets)
    columns = [np.where(lengths > 0, hash_strings(words), _NO_FEATURE)]
    for size in _AFFIX_BYTES:
        unused_bits = np.uint64(64 - 8 * size)
        for affix in splitmix64(prefixes << unused_bits), ~splitmix64(
            suffixes >> unused_bits
        ):
            columns.append(np.where(lengths >= size, affix, _NO_FEATURE))
    return np.stack(columns, axis=1).view(np.int64)


def _find_candidate_features(examples: DataFrame, max_candidates: int) -> pd.DataFrame:
    """Return document (``texts``) and occurrence (``uses``) counts of the top shared features.

    ``_NO_FEATURE`` holds the total word count.
    """

    def count_batches(batches: Batches) -> Batches:
        for batch in slices(batches, "text", BATCH_BYTES // 4):
            words = split_words(batch["text"])
            word_features = np.pad(_hash_features(words.vocabulary), [(0, 0), (1, 0)])
            feature_ids, features = pd.factorize(word_features.ravel())
            feature_ids = feature_ids.reshape(word_features.shape)[words.places]
            text_ids = np.repeat(np.arange(len(batch)), words.counts)
            doc_freqs = np.bincount(
                pd.unique((feature_ids << 32 | text_ids[:, None]).ravel()) >> 32
            )
            term_freqs = np.where(
                features == _NO_FEATURE, len(text_ids), np.bincount(feature_ids.ravel())
            )
            yield pa.record_batch(
                {"feature": features, "texts": doc_freqs, "uses": term_freqs}
            )

    counts = map_batches(
        examples, "text", count_batches, "feature long, texts long, uses long"
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("texts", "uses"))
    )
    shared_features = counts.where("texts > 1").orderBy(
        F.desc("texts"), F.desc("uses"), "feature"
    )
    return (
        shared_features.limit(max_candidates).toArrow().to_pandas().set_index("feature")
    )


def _count_feature_occurrences(corpus: DataFrame, features: np.ndarray) -> pd.Series:
    """Count the corpus words that have each feature. Each task emits its totals once."""
    broadcast_features = corpus.sparkSession.sparkContext.broadcast(features)

    def count_batches(batches: Batches) -> Batches:
        feature_index = pd.Index(broadcast_features.value)
        term_freqs = np.zeros(len(feature_index), np.int64)
        n_words = 0
        for batch in batches:
            words = split_words(batch["text"])
            word_features = _hash_features(words.vocabulary)
            feature_ids = feature_index.get_indexer(word_features.ravel())
            word_counts = np.repeat(np.bincount(words.places), word_features.shape[1])
            term_freqs += np.bincount(
                feature_ids + 1, word_counts, len(feature_index) + 1
            )[1:].astype(np.int64)
            n_words += len(words.places)
        term_freqs[feature_index.get_loc(_NO_FEATURE)] = n_words
        yield pa.record_batch(
            {
                "feature": broadcast_features.value[term_freqs > 0],
                "uses": term_freqs[term_freqs > 0],
            }
        )

    counts = map_batches(
        corpus.select("text"), "text", count_batches, "feature long, uses long"
    )
    totals = counts.groupBy("feature").agg(F.sum("uses").alias("uses"))
    return totals.toArrow().to_pandas().set_index("feature").uses
