"""A quality classifier trained with weak supervision instead of manual labels.

1. Heuristic labeling functions vote on every document, and Spark counts each vote pattern.
2. Expectation-maximization estimates each labeling function's accuracy on good and bad documents from
   their agreement (Dawid and Skene, 1979). This gives each pattern a posterior probability of being good.
3. The posteriors are soft labels for a logistic regression on hashed features, which scores all documents,
   including those where the labeling functions abstain or disagree. Tasks fit it on random folds of a
   sample, and their weights are averaged.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from snaptide.llm.batches import add_batch_columns, build_struct_lists
from snaptide.llm.documents import apply_preserving_columns, text_or_empty
from snaptide.llm.quality_signals import (
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    LabelingFunction,
    features,
    votes,
)
from snaptide.workspace import materialized

MAX_TRAINING_DOCS = 20_000

_FEATURE_BITS = 16
_MAX_LABELING_FUNCTIONS = 12
# Folds hold fewer documents when texts are long. Hashing caps the features per document, regardless of length.
_DOCS_PER_FOLD = 2500
_BYTES_PER_FOLD = 16 << 20
_MIN_FOLD_DOCS = 50
_MAX_ITERATIONS = 200
_L2_PENALTY = 1e-4
# Pseudo-counts of (correct, incorrect) votes per labeling function. They prevent label switching and keep a small
# or clean corpus from being split in two. A labeling function rarely rejects good text and catches some bad text.
_GOOD_ACCURACY_PRIOR = (50, 1)
_BAD_ACCURACY_PRIOR = (5, 5)
_CLASS_PRIOR = (8, 2)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each labeling function's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each vote pattern. Abstentions are ignored."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return _sigmoid(
            self.prior_log_odds
            + (patterns == GOOD) @ good_log_ratio
            + (patterns == BAD) @ bad_log_ratio
        )


@dataclass(frozen=True)
class QualityModel:
    """Feature weights that adjust the label model's prior. The model is untrained if ``training_docs`` is 0."""

    weights: np.ndarray
    label_model: LabelModel
    training_docs: int


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Run expectation-maximization on distinct vote patterns, weighted by their document ``counts``."""
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD

    def smoothed_rate(
        successes: np.ndarray, failures: np.ndarray, prior: tuple[int, int]
    ) -> np.ndarray:
        return (successes + prior[0]) / (successes + failures + sum(prior))

    posteriors = 0.5 ** voted_bad.sum(axis=1) ** 2
    for _ in range(max_iterations):
        good_counts = counts * posteriors
        bad_counts = counts * (1 - posteriors)
        model = LabelModel(
            smoothed_rate(good_counts.sum(), bad_counts.sum(), _CLASS_PRIOR),
            smoothed_rate(
                good_counts @ voted_good, good_counts @ voted_bad, _GOOD_ACCURACY_PRIOR
            ),
            smoothed_rate(
                bad_counts @ voted_bad, bad_counts @ voted_good, _BAD_ACCURACY_PRIOR
            ),
        )
        prev_posteriors = posteriors
        posteriors = model.posterior(patterns)
        if np.allclose(prev_posteriors, posteriors, rtol=0, atol=1e-9):
            break
    return model


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> QualityModel:
    """Fit the label model on all documents' votes, and the classifier on up to ``max_training_docs`` documents.

    The sample is the distinct texts with the smallest hashes, so it is independent of ids, row order and duplicates.
    On empty input the classifier is untrained and assigns every text the prior probability of being good.
    """
    if len(labellers) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"At most {_MAX_LABELING_FUNCTIONS} labellers keep the table of vote patterns small."
        )
    texts = docs.select(
        xxhash64("text").alias("lot"),
        octet_length(text_or_empty()).alias("size"),
        "text",
    )
    compute_votes = partial(_compute_vote_patterns, labellers=labellers)
    with materialized(
        add_batch_columns(texts, compute_votes, "votes binary", keep_text=False)
    ) as votes_df:
        pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
        sample = (
            votes_df.select("lot", "size")
            .distinct()
            .orderBy("lot")
            .limit(max_training_docs)
        )
        n_docs, total_bytes, max_hash = sample.agg(
            count("*"), F.sum("size"), F.max("lot")
        ).first()
    patterns = np.frombuffer(
        b"".join(row.votes for row in pattern_counts), np.int8
    ).reshape(-1, len(labellers))
    label_model = fit_label_model(
        patterns, np.array([row["count"] for row in pattern_counts])
    )

    weights = np.zeros(1 << _FEATURE_BITS)
    if n_docs:
        n_folds = math.ceil(
            max(
                n_docs / _DOCS_PER_FOLD,
                min(total_bytes / _BYTES_PER_FOLD, n_docs / _MIN_FOLD_DOCS),
            )
        )
        examples = add_batch_columns(
            texts.filter(col("lot") <= max_hash).distinct(),
            partial(
                _build_training_examples, labellers=labellers, label_model=label_model
            ),
            "chance double, features array<struct<slot: int, value: double>>",
            keep_text=False,
        )
        fold_weights = examples.groupBy(pmod("lot", lit(n_folds))).applyInArrow(
            lambda fold: _fit_fold(fold, label_model.prior_log_odds),
            "slot long, weight double",
        )
        mean_weights = (
            fold_weights.groupBy("slot")
            .agg((F.sum("weight") / n_folds).alias("weight"))
            .toArrow()
        )
        weights[mean_weights["slot"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(weights, label_model, n_docs)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` between 0 and 1, and an ``accepted`` flag for scores of at least ``threshold``.

    Null texts and texts without words score 0. For a given model, identical texts get the same score regardless
    of their ids. No shuffle is required.
    """
    scored = add_batch_columns(
        docs, partial(_scores, model=model), "quality_score double"
    )
    return scored.withColumn("accepted", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, with their original columns."""
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model, threshold).filter("accepted")
    )


def _fit_fold(examples: pa.Table, prior_log_odds: float) -> pa.Table:
    """Fit a logistic regression to one fold's soft labels using Nesterov's accelerated gradient descent."""
    examples = examples.sort_by("lot").combine_chunks()
    soft_labels = examples["chance"].to_numpy()
    doc_indices = pc.list_parent_indices(examples["features"]).to_numpy()
    slots, values = (
        field.to_numpy() for field in pc.list_flatten(examples["features"]).flatten()
    )
    active_slots, slots = np.unique(slots, return_inverse=True)

    step_size = 1 / (values @ values / len(soft_labels) / 4 + _L2_PENALTY)
    weights = lookahead = np.zeros(len(active_slots))
    for iteration in range(_MAX_ITERATIONS):
        errors = (
            _sigmoid(
                prior_log_odds
                + np.bincount(doc_indices, lookahead[slots] * values, len(soft_labels))
            )
            - soft_labels
        )
        gradient = (
            np.bincount(slots, errors[doc_indices] * values, len(active_slots))
            / len(soft_labels)
            + _L2_PENALTY * lookahead
        )
        prev_weights = weights
        weights = lookahead - step_size * gradient
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return pa.table({"slot": active_slots.astype(np.int64), "weight": weights})


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def _compute_vote_patterns(
    texts: pa.Array, labellers: Sequence[LabelingFunction]
) -> list:
    return [[row.tobytes() for row in votes(texts, labellers)]]


def _build_training_examples(
    texts: pa.Array, labellers: Sequence[LabelingFunction], label_model: LabelModel
) -> list:
    doc_indices, slots, values = features(texts, _FEATURE_BITS)
    return [
        label_model.posterior(votes(texts, labellers)),
        build_struct_lists(doc_indices, len(texts), slot=slots, value=values),
    ]


def _scores(texts: pa.Array, model: QualityModel) -> list:
    doc_indices, slots, values = features(texts, _FEATURE_BITS)
    weighted_sums = np.bincount(doc_indices, model.weights[slots] * values, len(texts))
    scores = _sigmoid(model.label_model.prior_log_odds + weighted_sums)
    return [
        np.where(
            np.bincount(doc_indices, minlength=len(texts)) > 0, scores.round(4), 0.0
        )
    ]
