"""Subword segmentation lattices for a fixed vocabulary, with forward-backward sums over all segmentations."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd

from eventmart.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    range_ids,
    slice_by_weight,
)
from eventmart.llm.words import TokenizedTexts

_LATTICE_BYTES, _STRETCH_BYTES = 1 << 16, 1 << 11


class Vocabulary:
    """Byte-level subword pieces in a reversed trie. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Read a tiktoken rank file, where each line holds a Base64-encoded piece and its rank."""
        return cls(
            [
                base64.b64decode(line.split(b" ")[0])
                for line in Path(path).read_bytes().splitlines()
            ]
        )

    def step(self, nodes: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
        """Return the trie node reached from each node by prepending a byte, or 0 if no piece has that suffix."""
        return self._steps.get_indexer(nodes << 8 | byte_values) + 1


class Lattice:
    """Segmentation lattices for a batch of words sorted by descending length.

    A cell represents a word prefix, and an edge a piece that ends there. Cells are ordered by prefix length,
    so each dynamic programming step operates on one slice that covers all words.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        layer_sizes = np.searchsorted(
            -lengths, -np.arange(lengths[0] + 1), side="right"
        )
        self._layers = lengths_to_offsets(layer_sizes)
        word_ids = expand_ranges(0, layer_sizes)
        prefix_lengths = range_ids(layer_sizes)
        self._finals = self._layers[lengths] + np.arange(len(lengths))

        cells = np.arange(len(lengths), len(word_ids))
        nodes = np.zeros(len(cells), np.int64)
        ends = starts[word_ids] + prefix_lengths
        in_degrees = np.zeros(len(word_ids), np.int64)
        edge_batches = []
        piece_length = 0
        while len(cells):
            piece_length += 1
            nodes = vocabulary.step(nodes, data[ends[cells] - piece_length])
            piece_ids = vocabulary.piece_at[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            target_cells = cells[matches]
            source_cells = (
                self._layers[prefix_lengths[target_cells] - piece_length]
                + word_ids[target_cells]
            )
            edge_batches.append(
                (
                    target_cells,
                    in_degrees[target_cells],
                    source_cells,
                    piece_ids[matches],
                )
            )
            in_degrees[target_cells] += 1
            active = np.flatnonzero(
                (nodes > 0) & (prefix_lengths[cells] > piece_length)
            )
            cells, nodes = cells[active], nodes[active]

        self._degrees = in_degrees
        self._edges = lengths_to_offsets(in_degrees)
        self._origins, self._pieces = np.empty((2, self._edges[-1]), np.int64)
        for target_cells, edge_offsets, source_cells, piece_ids in edge_batches:
            edge_ids = self._edges[target_cells] + edge_offsets
            self._origins[edge_ids], self._pieces[edge_ids] = source_cells, piece_ids

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood over all segmentations, per model (row of ``log_probs``)."""
        return self._forward(log_probs)[:, self._finals]

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighted by word frequency."""
        forward = self._forward(log_probs[None])[0]
        edge_counts = np.exp(
            forward[self._origins]
            + log_probs[self._pieces]
            - np.repeat(forward, self._degrees)
        )
        cell_counts = np.zeros(len(forward))
        cell_counts[self._finals] = frequencies
        for cells, edges in reversed(list(self._steps())):
            edge_counts[edges] *= np.repeat(cell_counts[cells], self._degrees[cells])
            cell_counts[self._origins[edges]] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(log_probs), self._layers[-1]))
        for cells, edges in self._steps():
            scores = forward.take(self._origins[edges], axis=1) + log_probs.take(
                self._pieces[edges], axis=1
            )
            first_edges = self._edges[cells] - edges.start
            # Shift the log-sum-exp by each cell's first (single-byte) edge to avoid underflow on long words.
            shift = scores.take(first_edges, axis=1)
            scores -= np.repeat(shift, self._degrees[cells], axis=1)
            forward[:, cells] = shift + np.log(
                np.add.reduceat(np.exp(scores, out=scores), first_edges, axis=1)
            )
        return forward

    def _steps(self) -> Iterator[tuple[slice, slice]]:
        for start, end in zip(self._layers[1:-1], self._layers[2:], strict=True):
            yield slice(start, end), slice(self._edges[start], self._edges[end])


def build_lattices(
    vocabulary: Vocabulary, words: TokenizedTexts, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield size-bounded lattices for the selected words, along with their positions in ``word_indices``.

    Each word is prefixed with a space. Words exceeding ``_STRETCH_BYTES`` are split into consecutive chunks, and
    their position appears once per chunk.
    """
    data = np.frombuffer(words.data, np.uint8).copy()
    starts = words.starts[word_indices] - 1
    lengths = words.lengths[word_indices] + 1
    data[starts] = ord(" ")
    chunk_counts = -(-lengths // _STRETCH_BYTES)
    positions = range_ids(chunk_counts)
    chunk_offsets = expand_ranges(0, chunk_counts) * _STRETCH_BYTES
    starts = starts[positions] + chunk_offsets
    lengths = np.minimum(lengths[positions] - chunk_offsets, _STRETCH_BYTES)
    order = np.argsort(-lengths, kind="stable")
    for batch in slice_by_weight(lengths[order], _LATTICE_BYTES):
        yield positions[order[batch]], Lattice(
            vocabulary, data, starts[order[batch]], lengths[order[batch]]
        )
