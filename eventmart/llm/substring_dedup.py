"""Cross-document substring deduplication using matching statistics over one FM-index per shard.

Searching every shard for every document would be quadratic, so shards are partitioned by content. The *anchor* of a
word window is its minimizer (the short shingle with the smallest hash), and a *passage* is a document span whose
windows share an anchor. Identical windows have the same anchor, so a passage is only sent to its anchor's shard.

1. Documents are hash-partitioned into blocks. Each block sends its distinct anchors, with counts, to their shards.
2. Each shard returns the anchors that occur more than once. Passages with other anchors cannot have a match.
3. The blocks send the remaining passages. Each shard indexes them, streams them through backward search, and
   returns the intervals whose matching statistics reach the threshold.
4. The blocks remove those intervals from their texts.

All three block-level steps reuse the same shuffle of the texts. To avoid skew from frequent text, each block
deduplicates its passages before sending them, and the windows of a hot anchor are partitioned by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm import parcels
from eventmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    range_ids,
    slice_by_weight,
    run_offsets,
    mix64,
)
from eventmart.llm.corpus import estimate_num_partitions
from eventmart.llm.fm_index import FMIndex
from eventmart.llm.words import TokenizedTexts, shingle_hashes

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept_text string"
)
_ANCHOR_DTYPE = np.dtype([("hash", "<u8"), ("count", "<u2")])
_INTERVAL_DTYPE = np.dtype([("start", "<u4"), ("length", "<u2")])


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 13, block_bytes: int = 4 << 20, crowd: int = 2000
) -> DataFrame:
    """Remove sequences of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and indexed as 64-bit hashes. Matching uses the original input, and repeats
    within one document are kept. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed``
    (zero-based, half-open word intervals) and ``kept_text`` (the remaining words joined by spaces).

    Null and empty texts have no words and produce an empty string. Rows with the same id are not deduplicated against
    each other, and null ids sort last. ``block_bytes`` is the target text size per task. ``crowd`` is the skew
    threshold: an anchor with more passages is spread across all shards. Neither setting changes the result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
    job = _DedupJob(
        min_words,
        estimate_num_partitions(docs.sparkSession, total_bytes, block_bytes),
        crowd,
        block_bytes,
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(job.parts)).cast("int")
    blocks = texts.withColumn("block", block_id).groupBy("block")

    def search_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return job.search_shard(key[0].as_py(), batches)

    anchors = blocks.applyInArrow(
        lambda key, rows: job.report_anchors(key[0].as_py(), rows),
        parcels.PACKED_SCHEMA,
    )
    repeated_anchors = anchors.groupBy("part").applyInArrow(
        lambda key, packed: job.find_repeated_anchors(key[0].as_py(), packed),
        parcels.PACKED_SCHEMA,
    )
    passages = blocks.cogroup(repeated_anchors.groupBy("part")).applyInArrow(
        lambda key, rows, packed: job.send_passages(key[0].as_py(), rows, packed),
        parcels.PACKED_SCHEMA,
    )
    intervals = passages.groupBy("part").applyInArrow(
        search_shard, parcels.PACKED_SCHEMA
    )
    return blocks.cogroup(intervals.groupBy("part")).applyInArrow(
        lambda rows, packed: job.cut_intervals(rows, packed), _RESULT_SCHEMA
    )


class _DocumentBlock:
    """Documents sorted deterministically, so word indices are consistent across steps."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = TokenizedTexts(self.rows["text"])

    def documents(self, word_indices: np.ndarray) -> np.ndarray:
        doc_ids = np.asarray(self.rows["doc_id"].fill_null(np.iinfo(np.int64).max))
        return doc_ids[
            np.searchsorted(self.words.bounds, word_indices, side="right") - 1
        ]

    def passages(
        self, hashes: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's starting word index, window count and anchor."""
        remaining = self.words.remaining()
        shingle_size = (window_size + 1) // 2
        shingles = shingle_hashes(hashes, remaining, shingle_size)
        minimizers = shingles.copy()
        for offset in range(1, window_size - shingle_size + 1):
            np.minimum(
                minimizers[:-offset], shingles[offset:], out=minimizers[:-offset]
            )
        starts = np.flatnonzero(remaining >= window_size)
        runs = run_offsets(minimizers[starts], starts + remaining[starts])
        # Periodic text produces long runs with the same anchor, so split them at the maximum passage length.
        max_windows = _max_windows_per_anchor(window_size)
        window_counts = np.diff(runs)
        passage_counts = -(-window_counts // max_windows)
        run_ids = range_ids(passage_counts)
        offsets = expand_ranges(0, passage_counts) * max_windows
        passage_starts = starts[runs[run_ids]] + offsets
        return (
            passage_starts,
            np.minimum(window_counts[run_ids] - offsets, max_windows),
            mix64(minimizers[passage_starts]),
        )


@dataclass(frozen=True)
class _DedupJob:
    """The deduplication steps, each of which processes a single block or shard."""

    window: int
    parts: int
    crowd: int
    block_bytes: int

    @property
    def passage(self) -> np.dtype:
        """The passage record dtype, with ``words`` zero-padded to the maximum passage length."""
        max_length = self.window + _max_windows_per_anchor(self.window) - 1
        return np.dtype(
            [
                ("words", "<u8", (max_length,)),
                ("length", "<u2"),
                ("document", "<i8"),
                ("start", "<u4"),
            ]
        )

    def report_anchors(self, block_id: int, rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        hashes, counts = np.unique(
            block.passages(block.words.hashes(), self.window)[2], return_counts=True
        )
        return pa.table(
            parcels.pack_records(
                _build_anchor_records(hashes, counts), self._shards(hashes), block_id
            )
        )

    def find_repeated_anchors(
        self, shard_id: int, packed_anchors: pa.Table
    ) -> pa.Table:
        anchors, senders = parcels.unpack_records(packed_anchors, _ANCHOR_DTYPE)
        group_ids, _ = pd.factorize(anchors["hash"].copy())
        totals = np.bincount(group_ids, anchors["count"])[group_ids]
        is_repeated = totals > 1
        repeated_anchors = _build_anchor_records(
            anchors["hash"][is_repeated], totals[is_repeated]
        )
        return pa.table(
            parcels.pack_records(repeated_anchors, senders[is_repeated], shard_id)
        )

    def send_passages(
        self, block_id: int, rows: pa.Table, packed_anchors: pa.Table
    ) -> pa.Table:
        block, (repeated_anchors, _) = _DocumentBlock(rows), parcels.unpack_records(
            packed_anchors, _ANCHOR_DTYPE
        )
        hashes = block.words.hashes()
        starts, window_counts, anchors = block.passages(hashes, self.window)
        anchor_indices = pd.Index(repeated_anchors["hash"].copy()).get_indexer(anchors)
        totals = np.append(repeated_anchors["count"], 0)[anchor_indices]
        totals[
            _mark_block_duplicates(
                block, hashes, starts, window_counts + self.window - 1
            )
        ] = 0

        is_hot = totals > self.crowd
        is_unsplit = (totals > 0) & ~is_hot
        hot_starts = expand_ranges(starts[is_hot], window_counts[is_hot])
        lengths = (
            np.append(window_counts[is_unsplit], np.ones(len(hot_starts), np.int64))
            + self.window
            - 1
        )
        passages = self._passages(
            block, hashes, np.append(starts[is_unsplit], hot_starts), lengths
        )
        shard_keys = np.append(
            anchors[is_unsplit], _hash_passages(passages[is_unsplit.sum() :])
        )
        return pa.table(
            parcels.pack_records(passages, self._shards(shard_keys), block_id)
        )

    def search_shard(
        self, shard_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate intervals. To limit memory use, search and evict duplicate passages when the buffer fills."""
        passages = np.empty(0, self.passage)
        senders = np.empty(0, np.int64)
        for batch in batches:
            batch_passages, batch_senders = parcels.unpack_records(batch, self.passage)
            passages = np.append(passages, batch_passages)
            senders = np.append(senders, batch_senders)
            if passages.nbytes > 8 * self.block_bytes:
                is_duplicate = _mark_duplicates(
                    _hash_passages(passages), passages["document"]
                )
                yield from self._search(
                    passages, passages[is_duplicate], senders[is_duplicate], shard_id
                )
                passages = passages[~is_duplicate]
                senders = senders[~is_duplicate]
        yield from self._search(passages, passages, senders, shard_id)

    def cut_intervals(self, rows: pa.Table, packed_intervals: pa.Table) -> pa.Table:
        block, (intervals, _) = _DocumentBlock(rows), parcels.unpack_records(
            packed_intervals, _INTERVAL_DTYPE
        )
        words, hashes = block.words, block.words.hashes()
        starts, window_counts, _ = block.passages(hashes, self.window)
        lengths = window_counts + self.window - 1
        is_duplicate = _mark_block_duplicates(block, hashes, starts, lengths)
        starts, lengths = np.append(
            starts[is_duplicate], intervals["start"]
        ), np.append(lengths[is_duplicate], intervals["length"])
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(words) + 1)
            for bounds in (starts, starts + lengths)
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

        kept_indices = np.flatnonzero(~is_removed)
        text_indices = words.text_numbers()
        kept_bounds = np.searchsorted(kept_indices, words.bounds)
        runs = run_offsets(is_removed, text_indices)
        span_starts = runs[:-1][is_removed[runs[:-1]]]
        span_ends = runs[1:][is_removed[runs[:-1]]]
        doc_starts = words.bounds[text_indices[span_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_bounds),
                "removed": to_list_array(
                    np.searchsorted(span_starts, words.bounds), spans
                ),
                "kept_text": pc.binary_join(
                    to_list_array(kept_bounds, words.strings(kept_indices)), " "
                ),
            }
        )

    def _search(
        self,
        passages: np.ndarray,
        queries: np.ndarray,
        senders: np.ndarray,
        shard_id: int,
    ) -> Iterator[pa.RecordBatch]:
        content_hashes = _hash_passages(passages)
        earliest = np.flatnonzero(
            ~_mark_duplicates(content_hashes, passages["document"])
        )
        index = FMIndex(
            *_unpad_passages(
                passages[
                    earliest[np.unique(content_hashes[earliest], return_index=True)[1]]
                ]
            )
        )
        for batch in slice_by_weight(queries["length"], self.block_bytes // 8):
            words, lengths, doc_ids = _unpad_passages(queries[batch])
            match_lengths = index.matching_statistics(
                words, lengths, doc_ids, at_least=self.window
            )
            # Keep only maximal matches: a match one word shorter than the previous match is contained in it.
            maximal = np.flatnonzero(
                (match_lengths >= self.window)
                & (np.diff(match_lengths, prepend=0) != -1)
            )
            passage_ids = range_ids(lengths)[maximal]
            starts = (
                queries[batch]["start"][passage_ids]
                + maximal
                - lengths_to_offsets(lengths)[passage_ids]
            )
            intervals = np.rec.fromarrays(
                [starts, match_lengths[maximal]], dtype=_INTERVAL_DTYPE
            )
            yield parcels.pack_records(intervals, senders[batch][passage_ids], shard_id)

    def _passages(
        self,
        block: _DocumentBlock,
        hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        passages = np.zeros(len(starts), self.passage)
        passages["length"], passages["start"], passages["document"] = (
            lengths,
            starts,
            block.documents(starts),
        )
        passages["words"][_non_padding_mask(passages)] = hashes[
            expand_ranges(starts, lengths)
        ]
        return passages

    def _shards(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self.parts)


def _max_windows_per_anchor(window_size: int) -> int:
    """Return the maximum number of consecutive windows that can contain the same anchor occurrence."""
    return window_size // 2 + 1


def _build_anchor_records(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(
        [hashes, np.minimum(counts, np.iinfo(np.uint16).max)], dtype=_ANCHOR_DTYPE
    )


def _non_padding_mask(passages: np.ndarray) -> np.ndarray:
    return np.arange(passages["words"].shape[1]) < passages["length"][:, None]


def _unpad_passages(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        passages["words"][_non_padding_mask(passages)],
        passages["length"].astype(np.int64),
        passages["document"],
    )


def _hash_passages(passages: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each passage's words."""
    factors = mix64(
        np.arange(1, passages["words"].shape[1] + 1, dtype=np.uint64)
    ) | np.uint64(1)
    return mix64(passages["words"] @ factors + passages["length"])


def _mark_block_duplicates(
    block: _DocumentBlock, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Flag passages that also occur under a smaller ``doc_id`` in this block, to deduplicate before the shuffle."""
    content_hashes = lengths.astype(np.uint64)
    for offset, factor in enumerate(
        mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    ):
        content_hashes += (
            hashes.take(starts + offset, mode="clip")
            * (lengths > offset)
            * (factor | np.uint64(1))
        )
    return _mark_duplicates(content_hashes, block.documents(starts))


def _mark_duplicates(content_hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    group_ids, unique_hashes = pd.factorize(content_hashes)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[group_ids]
