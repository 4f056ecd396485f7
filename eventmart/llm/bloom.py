"""A Bloom filter of bounded size, built by an aggregation and sent to the tasks that scan a corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Capped at 32 MiB. Exceeding that capacity only raises the false positive rate.
_SIZE_BITS = range(20, 29)
_BITS_PER_VALUE = 128
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes."""
        log2_size = min(
            max((df.count() * _BITS_PER_VALUE).bit_length(), _SIZE_BITS[0]),
            _SIZE_BITS[-1],
        )
        bit_indices = [
            F.shiftright(column, shift).bitwiseAND((1 << log2_size) - 1)
            for shift in _SHIFTS
        ]
        bits_by_word = df.select(F.explode(F.array(*bit_indices)).alias("bit")).groupBy(
            F.shiftright("bit", 6).alias("word")
        )
        word_masks = bits_by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")
        ).toArrow()
        words = np.zeros(1 << (log2_size - 6), np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all signed hashes that are in the filter, plus any false positives."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit_indices = (hashes >> shift) & (len(self.words) * 64 - 1)
            matches = np.flatnonzero(
                (self.words[bit_indices >> 6] >> (bit_indices & 63)) & 1
            )
            indices = indices[matches]
            hashes = hashes[matches]
        return indices
