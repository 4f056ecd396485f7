import numpy as np
import pytest

from eventmart.llm.label_model import LabelModel
from eventmart.llm.queries import toxicity_scores
from eventmart.llm.toxicity import score_toxicity
from eventmart.operators.frames import from_rows
from tests.llm.corpora import documents, generate_text, read_sample_rows

# The insults in this file are synthetic test data.


def make_labels_df(spark, rows):
    return from_rows(spark, rows, "doc_id bigint, toxic int").selectExpr(
        "*", "'extra' AS text", "1 AS votes"
    )


def test_label_model_recovers_labeler_accuracies_and_correlations():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.9, 0.85, 0.8, 0.9, 0.85, 0.7])
    labels = rng.random(20_000) < 0.3
    votes = labels[:, None] ^ (rng.random((len(labels), len(accuracies))) > accuracies)
    votes = np.column_stack([votes, votes[:, -1] ^ (rng.random(len(labels)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies()[:-1] == pytest.approx(accuracies, abs=0.02)
    assert model.correlations()[-1, -2] > 0.9 > 0.1 > abs(model.correlations()[0, 1])
    assert np.mean((model.posterior(votes) > 0.5) == labels) > 0.97


def test_scores_edge_cases_without_labels(spark):
    clean = [
        None,
        "",
        "?",
        "x" * 50_000,
        *(generate_text(seed, 40) for seed in range(150)),
    ]
    toxic = [f"{generate_text(seed, 30)} STUPID loser, shut up" for seed in range(20)]
    toxic += [generate_text(0, 30_000) + " pathetic idiot"]
    rows = [
        *enumerate(clean),
        *enumerate(toxic, start=1000),
        (1000, toxic[0]),
        (None, "fine"),
    ]
    scores, model = score_toxicity(documents(spark, rows), make_labels_df(spark, []))
    scores = scores.collect()
    assert (
        len(scores) == len(rows)
        and dict(scores)[0] == dict(scores)[1] == dict(scores)[None] > 0
    )
    assert all((score >= 0.3) == ((doc_id or 0) >= 1000) for doc_id, score in scores)
    assert (
        model.score(documents(spark, [(1, toxic[0])])).first().score
        == dict(scores)[1000]
    )


def test_learns_unknown_stem_from_few_labels(spark):
    def make_text(doc_id):
        return generate_text(doc_id, 60) + (
            f" Grömbl{doc_id}a grömbl{doc_id}b" if doc_id % 8 == 0 else ""
        )

    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    scores, _ = score_toxicity(docs, make_labels_df(spark, labels))
    assert all(
        (score >= 0.3) == (doc_id % 8 == 0) for doc_id, score in scores.collect()
    )


def test_held_out_accuracy(spark, large_sample_dir):
    labels = dict(read_sample_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    scored = toxicity_scores(spark, large_sample_dir).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    # Recall is capped at 0.95: six of the 120 toxic documents are junk text with no abusive words left.
    assert np.mean([row.predicted for row in held_out if labels[row.doc_id]]) >= 0.95
    assert np.mean([row.predicted for row in held_out if not labels[row.doc_id]]) < 0.02


def test_empty_input(spark):
    assert (
        score_toxicity(documents(spark, []), make_labels_df(spark, [(1, 1), (2, 0)]))[
            0
        ].collect()
        == []
    )
