"""Toxicity scoring with weak supervision.

1. Lexicons induced from labelled examples, if any, extend the hand-written voters (labelling functions).
2. A single pass over the corpus extracts each document's votes and cues.
3. A generative label model estimates the voters' accuracies and correlations from the votes on all documents.
4. A logistic regression on votes and cues is trained on the posterior labels and predicts the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.arrays import to_list_array, flatten_list_array, range_ids
from eventmart.llm.corpus import (
    numbers,
    materialize_with_metrics,
    select_texts,
    deterministic_uniform,
)
from eventmart.llm.label_model import LabelModel, sigmoid
from eventmart.llm.toxicity_voters import POOLED_VOTERS, Voters, induce_voters
from eventmart.llm.words import split_text_batches
from eventmart.operators.skew import spread

# L2 penalties. Cues are numerous and were selected using the labels, so they are regularized more than votes.
_VOTE_PENALTY, _CUE_PENALTY = 0.2, 20.0
_GRADIENT_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``weights`` holds the intercept, then one weight per voter, then one per cue."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning ``doc_id`` and ``score``."""
        return _predict_scores(_build_features(docs, self.voters), self.weights)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 3000,
    classifier_sample_size: int = 50_000,
    max_cues: int = 1000,
) -> tuple[DataFrame, ToxicityModel]:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, along with the fitted model.

    ``labels`` (``doc_id``, ``toxic``) may cover any subset of the documents or be empty. Null labels are ignored, and
    duplicates resolve to the maximum. Up to ``max_cues`` cues are mined from about ``examples_per_label`` documents per
    label, and the classifier is fitted on about ``classifier_sample_size``. All other steps use the full corpus.

    A score depends only on the full text, so identical texts score the same. Null and empty texts get the score of a
    text on which no voter fires. An empty input gives an empty result.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels, label_metrics = materialize_with_metrics(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "labels",
        toxic=F.count_if("toxic"),
    )
    voters = _induce_voters_from_sample(
        docs,
        labels,
        [label_metrics["rows"] - label_metrics["toxic"], label_metrics["toxic"]],
        examples_per_label,
        max_cues,
    )
    features, corpus_metrics = materialize_with_metrics(
        _build_features(docs, voters).join(labels, "doc_id", "left"), "features"
    )

    # The collected rows are bounded by the number of possible vote patterns, regardless of corpus size.
    patterns = _collect_sorted(
        features.groupBy("votes", "toxic").count(), "votes", "toxic"
    )
    votes, known_labels = _extract_votes_and_labels(patterns, voters)
    initial_probs = votes[:, -len(POOLED_VOTERS) :].mean(axis=1)
    label_model = LabelModel.fit(
        votes, patterns["count"].to_numpy(), known_labels, initial_probs
    )

    sampled_df = features.filter(
        deterministic_uniform("doc_id", 2) * corpus_metrics["rows"]
        < classifier_sample_size
    )
    sample = _collect_sorted(sampled_df.distinct(), "doc_id", "votes")
    votes, known_labels = _extract_votes_and_labels(sample, voters)
    penalties = np.repeat(
        [_VOTE_PENALTY, _CUE_PENALTY], [1 + len(voters.names), len(voters.cues)]
    )
    targets = np.where(
        np.isnan(known_labels), label_model.posterior(votes), known_labels
    )
    weights = _fit_logistic(sample["features"], targets, penalties)
    return _predict_scores(features, weights), ToxicityModel(
        voters, label_model, weights
    )


def _induce_voters_from_sample(
    docs: DataFrame,
    labels: DataFrame,
    class_counts: list[int],
    examples_per_label: int,
    max_cues: int,
) -> Voters:
    class_size = F.when(F.col("toxic"), class_counts[1]).otherwise(class_counts[0])
    sampled_labels = labels.filter(
        deterministic_uniform("doc_id", 1) * class_size < examples_per_label
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    length = F.length("text")
    toxic_fraction = F.try_divide(F.sum(F.when(F.col("toxic"), length)), F.sum(length))
    examples, metrics = materialize_with_metrics(
        examples, "examples", share=toxic_fraction
    )
    return induce_voters(spread(examples), metrics["share"] or 0.0, max_cues)


def _build_features(docs: DataFrame, voters: Voters) -> DataFrame:
    """Return each document's ``votes`` as a bitmask and its active ``features`` as indices into the weights."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            votes, cue_text_ids, cue_ids = voters.apply(batch["text"])
            text_ids, feature_ids = np.nonzero(
                np.column_stack([np.ones(len(batch), bool), votes])
            )
            text_ids = np.append(text_ids, cue_text_ids)
            feature_ids = np.append(feature_ids, 1 + votes.shape[1] + cue_ids)
            order = np.argsort(text_ids, kind="stable")
            offsets = np.searchsorted(text_ids[order], np.arange(len(batch) + 1))
            features = to_list_array(offsets, feature_ids[order].astype(np.int32))
            vote_bitmasks = votes @ (1 << np.arange(votes.shape[1]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "votes": vote_bitmasks,
                    "features": features,
                }
            )

    return select_texts(docs).mapInArrow(
        featurize_batches, "doc_id bigint, votes bigint, features array<int>"
    )


def _collect_sorted(df: DataFrame, *sort_columns: str) -> pa.Table:
    """Collect a small DataFrame as a sorted Arrow table, so order-dependent floating-point sums are reproducible."""
    return df.toArrow().sort_by([(column, "ascending") for column in sort_columns])


def _extract_votes_and_labels(
    table: pa.Table, voters: Voters
) -> tuple[np.ndarray, np.ndarray]:
    votes = (table["votes"].to_numpy()[:, None] >> np.arange(len(voters.names))) & 1
    return (
        votes.astype(bool),
        table["toxic"].cast(pa.float64()).fill_null(np.nan).to_numpy(),
    )


def _fit_logistic(
    features: pa.ChunkedArray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression on binary features and soft targets using Nesterov's accelerated gradient."""
    feature_ids, lengths = flatten_list_array(features)
    row_ids = range_ids(lengths)
    curvature_bound = (
        np.bincount(feature_ids, lengths[row_ids], len(penalties)) / 4 + penalties
    )
    weights = lookahead = np.zeros(len(penalties))
    for step in range(_GRADIENT_STEPS):
        errors = (
            sigmoid(np.bincount(row_ids, lookahead[feature_ids], len(targets)))
            - targets
        )
        new_weights = (
            lookahead
            - (
                np.bincount(feature_ids, errors[row_ids], len(penalties))
                + penalties * lookahead
            )
            / curvature_bound
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def _predict_scores(features: DataFrame, weights: np.ndarray) -> DataFrame:
    log_odds = F.aggregate(
        "features",
        F.lit(0.0),
        lambda acc, feature_id: acc + F.get(numbers(weights), feature_id),
    )
    return features.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))
