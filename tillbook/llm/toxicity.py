"""Train a toxicity classifier from confirmed toxic examples and unlabelled text.

Follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
Moderators label only toxic text, so there are no negative labels. Given the class prior p, the
negative-class risk is the risk on unlabelled text minus p times the risk on toxic text. This
estimate is kept non-negative, because the model would otherwise overfit by driving it below zero.

All unlabelled text is hash-partitioned into blocks. One linear classifier is trained per block
against the positive examples, with cue counts as features, and the weights are averaged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_texts
from tillbook.llm.cues import (
    CueCounts,
    CueSelectionConfig,
    count_cues,
    cue_counts,
    find_cues,
)
from tillbook.llm.documents import sample_by_hash, text_or_empty
from tillbook.session import get_shuffle_partitions
from tillbook.storage.workspace import materialize

# Initial weight of a cue that occurs only in toxic texts.
_INITIAL_STRENGTH = 4.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings for the toxicity classifier.

    ``max_examples`` caps the number of confirmed toxic texts, which are sampled by hash if there
    are more. All unlabelled text is used, in blocks of about ``block_rows`` rows. ``steps``,
    ``learning_rate`` and ``penalty`` are hyperparameters of ``fit``.
    """

    max_examples: int = 8192
    cues: CueSelectionConfig = CueSelectionConfig()
    block_rows: int = 16_384
    steps: int = 300
    learning_rate: float = 0.1
    penalty: float = 5e-5


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Hashed ``cues`` and model ``weights``: one per cue, then the length weight and the bias."""

    cues: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1 (most likely toxic). Null is scored as the empty string."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _FeatureMatrix(count_cues(texts, pd.Index(self.cues))).scores(
                    self.weights
                )
            )

        return map_texts(text, score_batch, "double")


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``text`` column of confirmed ``toxic`` rows and all ``unlabelled`` rows.

    ``prior`` is the fraction of toxic texts in the unlabelled data, which may include the positive
    examples. Duplicate examples count once. If there are no examples, no unlabelled text or no
    cues, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError(f"the prior must lie between 0 and 1, not {prior}")
    spark = unlabelled.sparkSession
    toxic, unlabelled = (
        df.select(text_or_empty().alias("text")) for df in (toxic, unlabelled)
    )
    examples = materialize(
        sample_by_hash(toxic, "text", config.max_examples), "toxic-examples"
    )
    cues, purity = find_cues(examples, unlabelled, prior, config.cues)
    if not len(cues):
        return ToxicityModel(cues, np.array([0, _logit(prior)]))
    toxic_counts = cue_counts(examples, cues).withColumn("order", F.xxhash64("*"))
    toxic_counts = spark.sparkContext.broadcast(toxic_counts.toArrow().sort_by("order"))

    def fit_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("order")
        counts = map(CueCounts.from_table, (toxic_counts.value, block))
        weights = fit(*counts, block["copies"].to_numpy(), prior, purity, config)
        return pa.table({"input": range(len(weights)), "weight": weights})

    avg_weights = (
        _assign_training_blocks(cue_counts(unlabelled, cues), config.block_rows)
        .groupBy("block")
        .applyInArrow(fit_block, "input long, weight double")
        .groupBy("input")
        .avg("weight")
    )
    return ToxicityModel(
        cues, np.array([weight for _, weight in sorted(avg_weights.collect())])
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Filter out documents that score ``threshold`` or higher.

    The score depends only on a row's full text, so duplicates are all kept or all dropped. Other
    columns pass through unchanged, including nulls.
    """
    return docs.where(model.score(F.col("text")) < threshold)


def fit(
    toxic: CueCounts,
    unlabelled: CueCounts,
    sample_weights: np.ndarray,
    prior: float,
    purity: np.ndarray,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Fit weights with Adam to minimise the non-negative risk under the sigmoid loss.

    When the estimated negative-class risk drops below zero, the step does gradient ascent on it
    instead. A cue's weight is its squared ``purity`` times a learned strength shared by all cues,
    plus an L2-regularised offset. Cue weights are constrained to be non-negative and the length
    weight non-positive. ``sample_weights`` is the number of rows each unlabelled row represents.
    """
    x_pos = _FeatureMatrix(toxic)
    x_unl = _FeatureMatrix(unlabelled)
    cue_scale = np.append(purity**2, [0, 0])
    params = np.append(np.zeros(len(purity) + 1), [_logit(prior), _INITIAL_STRENGTH])
    offsets, strength = params[:-1], params[-1:]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        pos_score, pos_grad = x_pos.mean_score(offsets + strength * cue_scale)
        unl_score, unl_grad = x_unl.mean_score(
            offsets + strength * cue_scale, sample_weights
        )
        neg_risk = unl_score - prior * pos_score
        neg_grad = unl_grad - prior * pos_grad
        weight_grad = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        gradient = np.append(weight_grad, weight_grad @ cue_scale)
        gradient[: len(purity)] += config.penalty * offsets[:-2]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step, 100)
        learning_rate = config.learning_rate * (1 - step / config.steps)
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        offsets[:-2], offsets[-2] = np.maximum(offsets, -strength * cue_scale)[
            :-2
        ], min(offsets[-2], 0)
    return offsets + strength * cue_scale


def _assign_training_blocks(counts: DataFrame, block_rows: int) -> DataFrame:
    """Hash rows into blocks that are each a representative sample, regardless of partitioning.

    Rows are deduplicated first, and each row's count is split evenly across blocks as ``copies``.
    """
    distinct = materialize(counts.groupBy(counts.columns).count(), "cue-counts")
    n_blocks = math.ceil(distinct.agg(F.sum("count")).first()[0] / block_rows)
    row_hash = F.xxhash64(*counts.columns)
    n_splits = F.least("count", F.lit(n_blocks))
    block = ((F.pmod(row_hash, n_blocks) + F.col("share")) % n_blocks).cast("int")
    return (
        distinct.withColumn("share", F.explode(F.sequence(F.lit(1), n_splits)))
        .withColumns(
            {"order": row_hash, "block": block, "copies": F.col("count") / n_splits}
        )
        .repartitionById(
            min(n_blocks, get_shuffle_partitions(counts.sparkSession)), F.col("block")
        )
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


class _FeatureMatrix:
    """Classifier features: log-scaled cue counts, log-scaled text length and a bias term."""

    def __init__(self, counts: CueCounts):
        self._text = counts.text
        self._cue = counts.cue.astype(np.int64)
        self._count = np.log1p(counts.count)
        self._length = np.log1p(counts.n_words / 100)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        cue_logits = np.bincount(
            self._text, self._count * weights[self._cue], len(self._length)
        )
        return 0.5 + 0.5 * np.tanh(
            (cue_logits + weights[-2] * self._length + weights[-1]) / 2
        )

    def mean_score(
        self, weights: np.ndarray, sample_weights: np.ndarray | None = None
    ) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss for a non-toxic label) and its gradient."""
        scores = self.scores(weights)
        losses = (
            scores / len(scores)
            if sample_weights is None
            else scores * sample_weights / sample_weights.sum()
        )
        logit_grad = losses * (1 - scores)
        cue_grad = np.bincount(
            self._cue, self._count * logit_grad[self._text], len(weights) - 2
        )
        return losses.sum(), np.append(
            cue_grad, [(logit_grad * self._length).sum(), logit_grad.sum()]
        )
