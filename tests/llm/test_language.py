import numpy as np
import pyarrow as pa
import pytest

from eventmart.llm.language import (
    LanguageModel,
    identify_languages,
    log_likelihoods,
    train_language_model,
)
from eventmart.llm.queries import document_languages
from eventmart.llm.segmentations import Vocabulary, build_lattices
from eventmart.llm.words import TokenizedTexts
from tests.llm.corpora import documents, read_sample_rows

VOCABULARY = Vocabulary([b" a", b"ab", b"ba", b" ab", b"aba", b"bab", "é".encode()])
LOG_PROBS = np.log(
    np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 10)
)


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    texts = ["ababab a", "b\n\nbabé  b", "", "x"]
    model = LanguageModel(VOCABULARY, list("0123456789"), np.zeros(10), LOG_PROBS)
    for text, actual in zip(texts, log_likelihoods(model, pa.array(texts)).T):
        normalized = "".join(f" {word}" for word in text.split()).encode()
        probs = [
            np.exp(LOG_PROBS[:, piece_ids].sum(axis=1))
            for piece_ids in enumerate_segmentations(normalized)
        ]
        assert actual == pytest.approx(np.log(sum(probs)))


def test_expected_counts_weight_segmentations_by_probability():
    frequencies = {"ba": 5, "ababab": 2, "abé": 1}
    expected = np.zeros(len(VOCABULARY.pieces))
    for word, frequency in frequencies.items():
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        probs = np.array(
            [np.exp(LOG_PROBS[0, piece_ids].sum()) for piece_ids in segmentations]
        )
        for piece_ids, prob in zip(segmentations, probs / probs.sum()):
            np.add.at(expected, piece_ids, frequency * prob)
    [(indices, lattice)] = build_lattices(
        VOCABULARY, TokenizedTexts(pa.array(list(frequencies))), np.arange(3)
    )
    assert lattice.expected_counts(
        LOG_PROBS[0], np.array([*frequencies.values()])[indices]
    ) == pytest.approx(expected)


def test_identify_languages_handles_edge_cases(spark):
    english = "the quick brown fox jumps over the lazy dog"
    russian = "съешь же ещё этих мягких французских булок"
    train_rows = [
        *[(1, english, "en")] * 2,
        (2, russian, "ru"),
        (3, None, "xx"),
        (4, "qq", None),
        (5, "", "ru"),
    ]
    model = train_language_model(documents(spark, train_rows))
    cases = {
        None: "und",
        "": "und",
        "12 + 3 = 15 ²": "und",
        "the dog": "en",
        "этих булок": "ru",
    }
    cases |= {
        "the fox " * 30_000: "en",
        "булок" * 100_000: "ru",
        "the " * 50 + russian * 400: "ru",
    }
    rows = [*enumerate(cases), (3, "the dog"), (None, "the dog")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == ["en", "ru"] and len(predictions) == len(rows)
    for doc_id, language, score in predictions:
        assert language == cases[dict(rows)[doc_id]] and (
            score == 0 if language == "und" else 0.9 < score <= 1
        )


def test_ties_resolve_to_first_language(spark):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    predictions = identify_languages(
        docs, train_language_model(docs, iterations=1)
    ).collect()
    assert {row[1:] for row in predictions} == {("a", 0.5)}


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, [(1, "text")]), model).collect() == [
        (1, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = document_languages(spark, sample_dir).filter("held_out").collect()
    assert (
        len(held_out) > 150
        and np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    )
