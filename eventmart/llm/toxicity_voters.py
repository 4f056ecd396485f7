"""Voters (labelling functions) for toxic text: hand-written lexicons and patterns, and lexicons induced from labels.

A lexicon is a list of *cues*. A cue is a lowercase word, or a stem plus ``*`` matching longer words with that prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    flatten_list_array,
    range_ids,
)
from eventmart.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_text_batches

# Common abuse by category and language; these stems also match as words. Induced lexicons cover corpus-specific terms.
LEXICONS = {
    "stupidity": "brainless cretin* dimwit* dumb dumbass* halfwit* idiot* imbecile* moron* nitwit* stupid*",
    "name_calling": "bastard* clown clowns coward* creep freak jerk jerks liar liars loser losers lowlife* scum*",
    "contempt": "despicable disgusting filth* garbage pathetic repulsive trash useless vermin vile worthless",
    "profanity": "asshole* bitch* bullshit* crap dickhead* fuck* motherfuck* shitty shit wanker*",
    "french": "abruti* connard* connasse* crétin* enfoiré* imbécile* merde ordure* putain salaud* salope*",
    "german": "abschaum arschloch* blödmann drecksau dummkopf mistkerl scheisse scheiße trottel vollidiot*",
    "spanish": "asqueroso* cabrón cabrones estúpid* gilipollas imbécil* mierda pendejo* puta",
}
# RE2 patterns for signals that single-word matching cannot capture.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:total|complete|waste))\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|strangle) (?:you|yourself)|hope you die|go to hell|shut up)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[i1]d1[o0]t|[i1]di0t)",
    "shouting": r"(?:\b[A-Z]{3,}[ !,]+){4}",
    "exclamations": r"[!?]{3}",
}
# Thresholds per voter: (minimum hit count, minimum ratio of hits to words).
POOLED_VOTERS = {
    "any_abuse": (1, 0.0),
    "repeated_abuse": (2, 0.0),
    "dense_abuse": (1, 0.004),
}

_STEM_LENGTHS = range(3, 13)
_INDUCED_LEXICONS = 8
# Cap on the matches counted for a cue in a single document.
_MAX_CUE_MATCHES = 4
# Minimum log-likelihood ratio for adding a cue to a lexicon, and the weight multiplier for the documents it covers.
_MIN_EVIDENCE, _EXPLAINED_WEIGHT = 7.0, 0.8
# Assumed rate at which a toxic cue occurs in clean text, relative to chance.
_CLEAN_RATIO = 0.05


@dataclass(frozen=True)
class Voters:
    """A set of voters. ``membership`` is a lexicon-by-cue mask; ``cues`` in no lexicon are classifier features only.

    Each lexicon and each pattern is a voter. The ``POOLED_VOTERS`` come last and count hits across all lexicons.
    """

    cues: list[str]
    lexicons: dict[str, list[str]]
    membership: np.ndarray

    @classmethod
    def of(cls, induced_cues: list[str], extra_cues: list[str]) -> Voters:
        lexicons = {
            name: sorted({*cues.split(), *cues.replace("*", "").split()})
            for name, cues in LEXICONS.items()
        }
        for index in range(min(len(induced_cues), _INDUCED_LEXICONS)):
            lexicons[f"induced_{index}"] = induced_cues[index::_INDUCED_LEXICONS]
        cues = sorted(
            {*extra_cues, *(cue for lexicon in lexicons.values() for cue in lexicon)}
        )
        return cls(
            cues,
            lexicons,
            np.array([np.isin(cues, lexicon) for lexicon in lexicons.values()]),
        )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *PATTERNS, *POOLED_VOTERS]

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vote matrix (one row per text), and the text ID and cue ID of each cue match."""
        vocab, text_ids, word_ids, term_counts = _bag_of_words(texts)
        cue_word_ids, cue_ids = _match_known_cues(vocab, self.cues)
        word_masks = np.array(
            [
                np.bincount(cue_word_ids, mask[cue_ids], len(vocab)) > 0
                for mask in self.membership
            ]
        )
        hits = [
            np.bincount(text_ids, mask[word_ids] * term_counts, len(texts))
            for mask in (*word_masks, word_masks.any(axis=0))
        ]
        pattern_votes = [
            np.asarray(pc.match_substring_regex(texts, pattern).fill_null(False))
            for pattern in PATTERNS.values()
        ]
        lengths = np.bincount(text_ids, term_counts, len(texts))
        pooled_votes = [
            hits[-1] >= np.maximum(min_hits, min_ratio * lengths)
            for min_hits, min_ratio in POOLED_VOTERS.values()
        ]
        votes = np.column_stack(
            [*(count > 0 for count in hits[:-1]), *pattern_votes, *pooled_votes]
        )
        return votes, *_count_cue_matches(text_ids, word_ids, cue_word_ids, cue_ids)[:2]


def induce_voters(examples: DataFrame, toxic_fraction: float, max_cues: int) -> Voters:
    """Mine lexicon voters from a bounded (``text``, ``toxic``) sample. ``toxic_fraction`` is weighted by length."""
    if not 0 < toxic_fraction < 1:
        return Voters.of([], [])
    candidates = _select_informative_cues(examples, toxic_fraction, max_cues)

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            vocab, text_ids, word_ids, _ = _bag_of_words(batch["text"])
            text_ids, cue_ids, match_counts = _count_cue_matches(
                text_ids, word_ids, *_match_known_cues(vocab, candidates)
            )
            offsets = np.searchsorted(text_ids, np.arange(len(batch) + 1))
            columns = [
                batch["toxic"],
                to_list_array(offsets, cue_ids.astype(np.int32)),
                to_list_array(offsets, match_counts),
            ]
            yield pa.record_batch(columns, ["toxic", "cues", "sightings"])

    matches = examples.mapInArrow(
        match_candidates, "toxic boolean, cues array<int>, sightings array<tinyint>"
    ).toArrow()
    return Voters.of(_greedy_cover(matches, candidates, toxic_fraction), candidates)


def _select_informative_cues(
    examples: DataFrame, toxic_fraction: float, max_cues: int
) -> list[str]:
    """Return the top cues by log-likelihood ratio, among those that occur in more than one toxic example."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            vocab, text_ids, word_ids, _ = _bag_of_words(batch["text"])
            cue_word_ids, cue_strings = _generate_cues(vocab)
            encoded = cue_strings.dictionary_encode()
            text_ids, cue_ids, match_counts = _count_cue_matches(
                text_ids, word_ids, cue_word_ids, encoded.indices.to_numpy()
            )
            is_toxic = np.asarray(batch["toxic"])[text_ids]
            sums = [
                np.bincount(cue_ids, values).astype(float)
                for values in (
                    is_toxic,
                    match_counts * is_toxic,
                    match_counts * ~is_toxic,
                )
            ]
            yield pa.record_batch(
                [encoded.dictionary, *sums], ["cue", "documents", "toxic", "clean"]
            )

    counts = examples.mapInArrow(
        count_cues, "cue string, documents double, toxic double, clean double"
    ).groupBy("cue")
    counts = counts.agg(
        *(F.sum(name).alias(name) for name in ("documents", "toxic", "clean"))
    )
    llr = _log_likelihood_ratio(F.col("toxic"), F.col("clean"), toxic_fraction)
    informative_cues = counts.where(
        (F.col("documents") > 1) & (llr >= _MIN_EVIDENCE / 2)
    )
    specificity_order = F.col("cue").endswith("*"), F.length("cue").desc(), "cue"
    return [
        row.cue
        for row in informative_cues.orderBy(llr.desc(), *specificity_order).take(
            max_cues
        )
    ]


def _log_likelihood_ratio(toxic_counts, clean_counts, toxic_fraction: float):
    """Compute the log-likelihood ratio of a cue indicating toxicity versus occurring at random, from match counts."""
    return toxic_counts * math.log(
        (1 - (1 - toxic_fraction) * _CLEAN_RATIO) / toxic_fraction
    ) + clean_counts * math.log(_CLEAN_RATIO)


def _greedy_cover(
    matches: pa.Table, candidates: list[str], toxic_fraction: float
) -> list[str]:
    """Greedily select cues by log-likelihood ratio, down-weighting the documents that each selected cue covers."""
    (cue_ids, lengths), (match_counts, _) = flatten_list_array(
        matches["cues"]
    ), flatten_list_array(matches["sightings"])
    text_ids = range_ids(lengths)
    weights = np.asarray(matches["toxic"]).astype(float)
    clean_counts = np.bincount(
        cue_ids, match_counts * (1 - weights[text_ids]), len(candidates)
    )
    stems = np.array(
        [candidate.rstrip("*") for candidate in candidates], np.dtypes.StringDType()
    )
    available = np.ones(len(candidates), bool)
    selected = []
    while available.any():
        toxic_counts = np.bincount(
            cue_ids, match_counts * weights[text_ids], len(candidates)
        )
        llr = (
            _log_likelihood_ratio(toxic_counts, clean_counts, toxic_fraction).round(6)
            * available
        )
        best = llr.argmax()
        if llr[best] < _MIN_EVIDENCE:
            break
        selected.append(candidates[best])
        available &= ~np.strings.startswith(stems, stems[best])
        covered = np.bincount(text_ids, cue_ids == best, len(weights)) > 0
        weights[covered] *= _EXPLAINED_WEIGHT
        # Prefixes of the selected stem only get credit for matches in documents it does not cover.
        match_counts = match_counts * ~(
            covered[text_ids] & np.strings.startswith(stems[best], stems)[cue_ids]
        )
    return selected


def _bag_of_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary and the sparse term counts as arrays of text IDs, word IDs and counts."""
    tokens = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
    word_ids, unique_hashes = pd.factorize(tokens.hashes())
    vocab_positions = np.empty(len(unique_hashes), np.int64)
    vocab_positions[word_ids] = np.arange(len(tokens))
    pairs, term_counts = np.unique(
        tokens.text_numbers() << 32 | word_ids, return_counts=True
    )
    return (
        pc.utf8_lower(tokens.strings(vocab_positions)),
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        term_counts,
    )


def _generate_cues(
    vocab: pa.Array, stem_lengths=_STEM_LENGTHS
) -> tuple[np.ndarray, pa.Array]:
    """Generate the whole-word and stem cues for each word, as parallel arrays of word IDs and cues."""
    lengths = pc.utf8_length(vocab).to_numpy()
    word_ids, cues = [np.arange(len(vocab))], [vocab]
    for length in stem_lengths:
        word_ids.append(np.flatnonzero(lengths > length))
        stems = pc.utf8_slice_codeunits(vocab.take(word_ids[-1]), 0, length)
        cues.append(pc.binary_join_element_wise(stems, "*", ""))
    return np.concatenate(word_ids), pa.concat_arrays(cues)


def _match_known_cues(
    vocab: pa.Array, cues: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``vocab`` and ``cues`` of each matching word-cue pair."""
    word_ids, cue_strings = _generate_cues(
        vocab, {len(cue) - 1 for cue in cues if cue.endswith("*")}
    )
    cue_ids = (
        pc.index_in(cue_strings, pa.array(cues, pa.string())).fill_null(-1).to_numpy()
    )
    return word_ids[cue_ids >= 0], cue_ids[cue_ids >= 0]


def _count_cue_matches(
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    cue_word_ids: np.ndarray,
    cue_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Join texts to cues on word ID. Returns text IDs, cue IDs and capped counts of distinct matching words."""
    cues_per_word = np.bincount(cue_word_ids, minlength=word_ids.max(initial=0) + 1)
    matched_cue_ids = cue_ids[np.argsort(cue_word_ids, kind="stable")][
        expand_ranges(
            lengths_to_offsets(cues_per_word)[word_ids], cues_per_word[word_ids]
        )
    ]
    pairs, counts = np.unique(
        np.repeat(text_ids, cues_per_word[word_ids]) << 32 | matched_cue_ids,
        return_counts=True,
    )
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.minimum(counts, _MAX_CUE_MATCHES).astype(np.int8),
    )
