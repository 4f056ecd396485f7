"""Weakly supervised PII detection using only DataFrame operations.

1. Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each.
2. Expectation-maximisation estimates each labeler's reliability from their agreement on all candidates.
3. A logistic span classifier is trained on the resulting posterior labels, using votes and shape features.
4. Valid emails, IP addresses, cards and phone numbers are always reported. The classifier adds spans of other kinds.

Each training iteration is an aggregation over a table with one row per distinct feature vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.corpus import numbers, row_key, materialize, select_texts
from eventmart.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    labeler_votes,
    shape_features,
    is_valid_candidate,
)
from eventmart.operators.frames import with_column_evaluated_once

_CONTEXT_CHARS = 40
# Smoothing prior for each labeler: its initial reliability and the prior's weight in pseudo-votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_L2_PENALTY = 1.0
_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, base: boolean, score: double>>"


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy when it does not abstain, and the classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: list[float]


def detect_pii(
    docs: DataFrame,
    threshold: float = 0.6,
    em_iterations: int = 6,
    newton_steps: int = 3,
) -> tuple[DataFrame, SpanModel]:
    """Detect PII and return ``doc_id`` and ``spans`` (in text order) for each input row, plus the trained model.

    A span has a zero-based ``start`` and exclusive ``end`` in code points, a ``kind``, a ``base`` match flag and the
    classifier's ``score``. Non-base spans score at least ``threshold`` and overlap no other span. Null and empty texts
    have no spans. Duplicate rows get the same spans and count once in training. Empty input gives an empty result.
    """
    candidates = materialize(
        _extract_candidates(select_texts(docs)), "candidates"
    ).withColumn("valid", is_valid_candidate())
    features = F.array(*labeler_votes().values(), *shape_features())
    is_base = F.col("kind").isin(*BASE_KINDS) & F.col("valid")
    featurized = materialize(
        candidates.select(
            "key",
            "start",
            "end",
            "kind",
            is_base.alias("base"),
            features.alias("features"),
        ),
        "votes",
    )
    model = _train_span_model(
        materialize(featurized.groupBy("features").count(), "patterns"),
        em_iterations,
        newton_steps,
    )

    scored = featurized.withColumn("score", _predict_probability(model.weights))
    accepted = scored.filter(
        F.col("base") | ~F.col("kind").isin(*BASE_KINDS) & (F.col("score") >= threshold)
    )
    span = F.struct("start", "end", "kind", "base", "score")
    spans = (
        _drop_overlapping_spans(accepted)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    doc_spans = docs.select(row_key().alias("key")).join(spans, "key", "left")
    return (
        doc_spans.select(
            "key.doc_id",
            F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        ),
        model,
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = span["start"] - acc["end"]
        appended = F.concat(
            acc["text"],
            F.substr(text, acc["end"] + 1, gap),
            F.lit("["),
            span["kind"],
            F.lit("]"),
        )
        redacted = F.when(gap >= 0, appended).otherwise(acc["text"])
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    initial = F.expr("named_struct('text', '', 'end', 0L)")
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Extract all matches for each PII kind, with their offsets and surrounding context.

    Spark returns matches and the gaps between them, but no offsets, so offsets are the cumulative sum of their lengths.
    """
    guards = sorted({spec.guard for spec in KINDS.values()})
    df = with_column_evaluated_once(
        texts, "passed", F.array(*(F.col("text").rlike(guard) for guard in guards))
    )
    matches = [
        F.when(
            F.col("passed")[guards.index(spec.guard)],
            F.regexp_extract_all("text", F.lit(spec.pattern), 0),
        )
        for spec in KINDS.values()
    ]
    df = with_column_evaluated_once(df, "matches", F.array(*matches))
    matches_by_kind = []
    for kind_index, (name, spec) in enumerate(KINDS.items()):
        values = F.col("matches")[kind_index]
        gaps = F.when(F.array_size(values) > 0, F.split("text", spec.pattern))
        matches_by_kind.append(
            F.struct(
                F.lit(name).alias("kind"), values.alias("values"), gaps.alias("gaps")
            )
        )
    df = df.filter(F.exists("matches", lambda values: F.array_size(values) > 0))
    df = df.withColumn("key", row_key()).select(
        "key", F.inline(F.array(*matches_by_kind))
    )

    def build_candidate(value: Column, index: Column) -> Column:
        gap = F.get("gaps", index)
        return F.struct(
            index.alias("number"),
            value.alias("value"),
            (F.length(gap) + F.length(value)).alias("advance"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(F.get("gaps", index + 1), F.lit(1)).alias("after"),
        )

    candidates = (
        df.select("key", "kind", F.inline(F.transform("values", build_candidate)))
        .repartition("key")
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("number"))
    with_offsets = candidates.withColumns(
        {"start": end - F.length("value"), "end": end}
    )
    return with_offsets.drop("number", "advance")


def _train_span_model(
    feature_counts: DataFrame, em_iterations: int, newton_steps: int
) -> SpanModel:
    """Fit the label model and classifier on distinct ``features`` (votes first), weighted by candidate ``count``."""
    labeler_names = list(labeler_votes())
    count = F.col("count")
    reliabilities = [_PRIOR_RELIABILITY] * len(labeler_names)
    entries = feature_counts.select(
        "*", F.posexplode("features").alias("row", "x")
    ).filter(F.col("x") != 0)
    for _ in range(em_iterations):
        p_correct = 0.5 + F.col("x") * (
            _predict_probability(_log_odds(reliabilities)) - 0.5
        )
        vote_counts = (
            entries.filter(F.col("row") < len(labeler_names))
            .groupBy("row")
            .agg(F.sum(count * p_correct), F.sum(count))
        )
        for labeler, n_correct, n_votes in vote_counts.collect():
            reliabilities[labeler] = (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
                n_votes + _PRIOR_VOTES
            )

    # Regularise towards the label model's weights, so the classifier falls back to them where data is sparse.
    weights = prior_weights = np.pad(
        _log_odds(reliabilities), (0, len(shape_features()))
    )
    feature_pairs = entries.select(
        "*", F.posexplode("features").alias("column", "y")
    ).filter(F.col("y") != 0)
    for _ in range(newton_steps):
        predicted = _predict_probability(weights.tolist())
        x = F.col("x")
        error = predicted - _predict_probability(_log_odds(reliabilities))
        variance = predicted * (1 - predicted)
        sums = feature_pairs.groupBy("row", "column").agg(
            F.sum(count * error * x), F.sum(count * variance * x * F.col("y"))
        )
        gradient = _L2_PENALTY * (weights - prior_weights)
        hessian = _L2_PENALTY * np.eye(len(weights))
        for row, column, gradient_term, hessian_term in sums.collect():
            gradient[row] += gradient_term * (row == column)
            hessian[row, column] += hessian_term
        weights = weights - np.linalg.solve(hessian, gradient)
    return SpanModel(
        dict(zip(labeler_names, reliabilities, strict=True)), weights.tolist()
    )


def _log_odds(probabilities: list[float]) -> list[float]:
    return [math.log(probability / (1 - probability)) for probability in probabilities]


def _predict_probability(weights: list[float]) -> Column:
    """Return the sigmoid of the dot product of ``weights`` and the first ``len(weights)`` entries of ``features``."""
    terms = F.zip_with(
        F.slice("features", 1, len(weights)),
        numbers(weights),
        lambda x, weight: x * weight,
    )
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that overlap a base span or any span that starts before them."""
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("base"), F.desc("end"), "kind"
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_base_start = F.min(F.when(F.col("base"), F.col("start"))).over(
        Window.partitionBy("key").orderBy(F.desc("start"))
    )
    has_overlap = F.coalesce(
        (max_prev_end > F.col("start")) | (next_base_start < F.col("end")), F.lit(False)
    )
    return spans.withColumn("clash", has_overlap).filter(
        F.col("base") | ~F.col("clash")
    )
