"""Vectorized tokenization and hashing for batches of texts.

All separators are ASCII characters, so texts can be split as UTF-8 bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventmart.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    range_ids,
    slice_by_weight,
    mix64,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound memory use. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, max_bytes):
            yield batch[row_slice]


class TokenizedTexts:
    """The flattened tokens of a batch of texts. Text ``i`` spans token indices ``bounds[i]`` to ``bounds[i + 1]``.

    A null text has no tokens. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b" ".join([b"", *encoded, b" " * 8])
        self.data = joined.lower() if lower else joined
        is_token_byte = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
        self.starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts,
            lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64)),
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return range_ids(self.counts)

    def remaining(self) -> np.ndarray:
        """For each token, return the number of tokens remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the tokens at ``indices`` as strings."""
        offsets = pa.py_buffer(np.append(self._edges, len(self.data)))
        tokens_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges), offsets, pa.py_buffer(self.data)
        )
        return tokens_and_separators.take(indices * 2).cast(pa.string())

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each token as a little-endian integer."""
        return self._eight_bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token."""
        hashes = mix64(self.heads() + self.lengths.view(np.uint64) * _HASH_MULTIPLIER)
        long_indices = np.flatnonzero(self.lengths > 8)
        tail_chunk_counts = (self.lengths[long_indices] - 1) // 8
        token_indices = np.repeat(long_indices, tail_chunk_counts)
        offsets = expand_ranges(1, tail_chunk_counts) * 8
        tails = self._eight_bytes(
            self.starts[token_indices] + offsets, self.lengths[token_indices] - offsets
        )
        tails = mix64(mix64(tails) + offsets.view(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_indices] = mix64(
            hashes[long_indices]
            + np.add.reduceat(tails, lengths_to_offsets(tail_chunk_counts)[:-1])
        )
        return hashes

    def _eight_bytes(
        self, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        sliding_windows = np.ndarray(
            (len(self.data) - 7,), "<u8", self.data, strides=(1,)
        )
        return (
            sliding_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )


def shingle_hashes(
    token_hashes: np.ndarray, remaining: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Hash the shingle of ``shingle_size`` tokens starting at each token, truncated at the end of its text."""
    hashes = token_hashes.copy()
    for offset in range(1, shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes[:-offset] += token_hashes[offset:] * (remaining[:-offset] > offset)
    return mix64(hashes)
