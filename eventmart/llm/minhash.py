"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010), laid out for a multi-index Hamming join.

A signature has 120 symbols of 12 bits, packed into 24 chunks of five. If two signatures differ in at most 47
symbols, then by the pigeonhole principle some chunk differs in at most one (Norouzi, Punjani and Fleet, 2012).
Sets with a Jaccard similarity of 0.8 differ in 24 symbols on average, and in over 47 with probability below 1e-6.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)
from eventmart.llm.words import TokenizedTexts, shingle_hashes, split_text_batches

BITS, SYMBOLS_PER_CHUNK, CHUNKS = 12, 5, 24
SYMBOLS = SYMBOLS_PER_CHUNK * CHUNKS
RADIUS = 2 * CHUNKS - 1

_SYMBOL_MASKS = [
    ((1 << BITS) - 1) << (BITS * position) for position in range(SYMBOLS_PER_CHUNK)
]
_TOP_BITS = sum(
    1 << (BITS * position + BITS - 1) for position in range(SYMBOLS_PER_CHUNK)
)
_OTHER_BITS = sum(_SYMBOL_MASKS) - _TOP_BITS
# The low bits of an LSH key identify the masked symbol.
_VARIANT_BITS = SYMBOLS.bit_length()


def miss_probability(similarity: float) -> float:
    """Return the probability that two sets with this Jaccard similarity have a signature distance above ``RADIUS``."""
    p_mismatch = (1 - similarity) * (1 - 2.0**-BITS)
    missed_distances = range(RADIUS + 1, SYMBOLS + 1)
    return sum(
        math.comb(SYMBOLS, k) * p_mismatch**k * (1 - p_mismatch) ** (SYMBOLS - k)
        for k in missed_distances
    )


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the size of each set.

    A text with fewer than ``shingle_words`` words has one shingle, and a text without words has none.
    """
    tokens = TokenizedTexts(texts, lower=True)
    remaining = tokens.remaining()
    text_indices = tokens.text_numbers()
    is_complete = remaining >= np.minimum(shingle_words, tokens.counts)[text_indices]
    shingles = shingle_hashes(tokens.hashes(), remaining, shingle_words)[is_complete]
    text_indices = text_indices[is_complete]
    for text_shingles in np.split(shingles, np.cumsum(np.bincount(text_indices))[:-1]):
        text_shingles.sort()
    distinct_mask = run_start_mask(shingles, text_indices)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


def compute_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures as one row of packed chunks per set. Empty sets get an all-zero row."""
    values = shingles.astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    seeds = mix64(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
    min_hashes = np.empty((SYMBOLS, len(starts)), np.uint64)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
        min_hashes[i] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    symbols = (
        (mix64(min_hashes + seeds[:, None]) >> np.uint64(64 - BITS)).astype(np.int64).T
    )
    chunks = np.zeros((len(sizes), CHUNKS), np.int64)
    chunks[sizes > 0] = (
        symbols.reshape(-1, CHUNKS, SYMBOLS_PER_CHUNK)
        << BITS * np.arange(SYMBOLS_PER_CHUNK)
    ).sum(2)
    return chunks


def compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, a 128-bit ``set_id`` and the ``signature`` for each row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, sizes = build_shingle_sets(batch["text"], shingle_words)
            shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": sizes,
                    "set_id": pa.array(
                        [
                            hashlib.sha256(hashes).digest()[:16]
                            for hashes in shingle_sets
                        ],
                        pa.binary(),
                    ),
                    "signature": to_list_array(
                        np.arange(len(batch) + 1) * CHUNKS,
                        compute_signatures(shingles, sizes).ravel(),
                    ),
                }
            )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_id binary, signature array<bigint>"
    return texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        sketch_batches, schema
    )


def build_lsh_keys(signatures: DataFrame) -> DataFrame:
    """Build each ``node``'s LSH keys: one ``key`` per signature chunk and masked symbol within that chunk."""
    chunks = signatures.select(
        "node", F.posexplode("signature").alias("chunk_no", "chunk")
    )
    variants = chunks.select(
        "*",
        F.posexplode(F.lit([~mask for mask in _SYMBOL_MASKS])).alias("place", "mask"),
    )
    hash_bits = F.shiftleft(
        F.xxhash64(F.col("chunk").bitwiseAND(F.col("mask"))), _VARIANT_BITS
    )
    return variants.select(
        "node",
        hash_bits.bitwiseOR(
            F.col("chunk_no") * SYMBOLS_PER_CHUNK + F.col("place")
        ).alias("key"),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the symbols in which two signatures differ."""

    def count_mismatches(left_chunk: Column, right_chunk: Column) -> Column:
        diff_bits = left_chunk.bitwiseXOR(right_chunk)
        return F.bit_count(
            (diff_bits.bitwiseAND(_OTHER_BITS) + _OTHER_BITS)
            .bitwiseOR(diff_bits)
            .bitwiseAND(_TOP_BITS)
        )

    return F.aggregate(
        F.zip_with(left, right, count_mismatches),
        F.lit(0),
        lambda acc, count: acc + count,
    )


def is_first_match(left: np.ndarray, right: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of signature pairs matched on ``keys`` that are within ``RADIUS`` and share no earlier key.

    This reports each near pair exactly once, regardless of how many keys it shares.
    """
    diff_bits = left ^ right
    mismatch_flags = (((diff_bits & _OTHER_BITS) + _OTHER_BITS) | diff_bits) & _TOP_BITS
    mismatch_counts = np.bitwise_count(mismatch_flags)
    chunk_no, masked_pos = np.divmod(
        keys & ((1 << _VARIANT_BITS) - 1), SYMBOLS_PER_CHUNK
    )
    pair_idx = np.flatnonzero((mismatch_counts <= 1).argmax(axis=1) == chunk_no)
    chunk_flags = mismatch_flags[pair_idx, chunk_no[pair_idx]]
    mismatch_pos = np.bitwise_count(np.maximum(chunk_flags - 1, 0)) // BITS
    return pair_idx[
        (mismatch_pos == masked_pos[pair_idx])
        & (mismatch_counts[pair_idx].sum(axis=1) <= RADIUS)
    ]
