"""Language identification with segmentation-marginalised unigram models.

All languages share one fixed public vocabulary, and each has its own piece probabilities, learned by
expectation-maximisation (Kudo, 2018). A text's likelihood is the sum over all its segmentations, computed with the
forward algorithm. Whitespace is normalised to a single space prefixed to the next word, so the sum factorises over
words, and each distinct word in a batch is scored only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.corpus import (
    row_key,
    materialize,
    select_texts,
    deterministic_uniform,
)
from eventmart.llm.segmentations import Vocabulary, build_lattices
from eventmart.llm.words import TokenizedTexts, split_text_batches
from eventmart.operators.skew import spread

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# The model is sent to every task, so cap its size. This limit allows over a thousand languages.
MAX_MODEL_BYTES = 256 << 20

_PSEUDO_COUNT = 0.01
_SCORING_BYTES = 4 << 20
_LANGUAGES_PER_BATCH = 8


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has one row per language and one column per vocabulary piece."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def train_language_model(
    labelled: DataFrame,
    vocabulary_path: str | None = None,
    sample_documents: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Train on rows of ``doc_id``, ``text`` and ``lang``, ignoring rows with a null text or language.

    Piece probabilities are fitted on up to roughly ``sample_documents`` rows per language, and the priors on all
    rows. ``vocabulary_path`` is a tiktoken rank file and defaults to a multilingual one in ``TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary.from_rank_file(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    vocab_size = len(vocabulary.pieces)
    valid_docs = labelled.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    max_languages = MAX_MODEL_BYTES // (4 * vocab_size)
    doc_counts = dict(
        valid_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The column lang has over {max_languages} values, too many to be languages."
        )

    languages = list(doc_counts)
    counts = np.array(list(doc_counts.values()), float)
    log_probs = np.full((len(languages), vocab_size), -np.log(vocab_size), np.float32)
    if languages:
        lang_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
        sample = valid_docs.where(
            deterministic_uniform("doc_id", 0)
            < F.get(F.lit((sample_documents / counts).tolist()), lang_idx)
        )
        word = F.explode(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0))
        words = spread(sample).select(lang_idx.alias("language"), word.alias("text"))
        word_counts = spread(
            materialize(words.groupBy("language", "text").count(), "words")
        )
        for _ in range(iterations):
            piece_counts = (
                _compute_expected_counts(word_counts, vocabulary, log_probs)
                + _PSEUDO_COUNT
            )
            log_probs = np.log(
                piece_counts / piece_counts.sum(axis=1, keepdims=True)
            ).astype(np.float32)
    return LanguageModel(
        vocabulary, languages, np.log(counts / max(counts.sum(), 1)), log_probs
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keyed: bool = False
) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its posterior ``score`` for each input row.

    Predictions use the full text and no other column. Ties go to the language that sorts first. Texts that are null
    or contain no letters get ``und`` with score 0, as do all texts if the model has no languages. With ``keyed``,
    the row's ``key`` replaces ``doc_id``, so that rows with null or duplicate ids can be distinguished.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*model.languages, UNDETERMINED])
        for batch in split_text_batches(batches, _SCORING_BYTES):
            best_idx = np.full(len(batch), len(model.languages))
            score = np.zeros(len(batch))
            letter_mask = batch["lettered"].to_numpy(zero_copy_only=False)
            if model.languages and letter_mask.any():
                log_joint = (
                    log_likelihoods(model, batch["text"].filter(letter_mask))
                    + model.log_priors[:, None]
                )
                best_idx[letter_mask] = log_joint.argmax(axis=0)
                score[letter_mask] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                    axis=0
                )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "lang_pred": labels.take(best_idx),
                    "score": score,
                }
            )

    texts = select_texts(docs).select(
        row_key().alias("key"), "text", has_letter().alias("lettered")
    )
    predictions = texts.mapInArrow(
        predict_batches,
        "key struct<doc_id: bigint, text_hash: bigint>, lang_pred string, score double",
    )
    return predictions.select("key" if keyed else "key.doc_id", "lang_pred", "score")


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the log-likelihood for each language and text, marginalised over all segmentations."""
    words = TokenizedTexts(texts)
    word_ids, unique_hashes = pd.factorize(words.hashes())
    unique_positions = np.empty(len(unique_hashes), np.int64)
    unique_positions[word_ids] = np.arange(len(words))
    text_indices, totals = words.text_numbers(), []
    for start in range(0, len(model.languages), _LANGUAGES_PER_BATCH):
        log_probs = model.log_probs[start : start + _LANGUAGES_PER_BATCH]
        scores = np.zeros((len(log_probs), len(unique_positions)))
        for indices, lattice in build_lattices(
            model.vocabulary, words, unique_positions
        ):
            for word_scores, lattice_scores in zip(
                scores, lattice.log_likelihoods(log_probs), strict=True
            ):
                np.add.at(word_scores, indices, lattice_scores)
        totals += [
            np.bincount(text_indices, word_scores[word_ids], len(texts))
            for word_scores in scores
        ]
    return np.array(totals)


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute the expected count of each piece per language over all sampled words."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_idx in pc.unique(batch["language"]).to_pylist():
                rows = batch.filter(pc.equal(batch["language"], lang_idx))
                counts = rows["count"].to_numpy()
                lattices = build_lattices(
                    vocabulary, TokenizedTexts(rows["text"]), np.arange(len(rows))
                )
                piece_counts = sum(
                    lattice.expected_counts(log_probs[lang_idx], counts[indices])
                    for indices, lattice in lattices
                )
                piece_ids = np.flatnonzero(piece_counts)
                yield pa.record_batch(
                    {
                        "cell": lang_idx * len(piece_counts) + piece_ids,
                        "uses": piece_counts[piece_ids],
                    }
                )

    partial_counts = word_counts.mapInArrow(count_pieces, "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), log_probs.size
    ).reshape(log_probs.shape)
