"""Multi-index Hamming join: find all signature pairs within the radius, except those already known to be connected.

Signatures that share an index key form a bucket. Large buckets are split into slices, and each pair of slices is a
tile processed by one task. A bucket's largest known component is its *core*. Core slices are never compared with
each other, so the cost of a huge near-duplicate cluster is proportional to its size times the number of members
that are still unconnected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm import minhash
from eventmart.llm.arrays import (
    to_list_array,
    expand_ranges,
    flatten_list_array,
    range_ids,
    slice_by_weight,
    run_offsets,
)
from eventmart.llm.corpus import (
    estimate_num_partitions,
    materialize,
    materialize_with_metrics,
)
from eventmart.operators.skew import lookup

PAIRS_SCHEMA = (
    "left_cell bigint, right_cell bigint, lefts array<bigint>, rights array<bigint>"
)

_ROWS_PER_PARTITION = 20_000
_COMPARISONS_PER_STEP = 1 << 12
_COMPARISONS_PER_BATCH = 1 << 21


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets: ``key``, ``node``, ``leader`` (smallest node) and ``size``."""
    # Each signature expands to many keys, so partition by row count: input bytes are a poor estimate of the work.
    num_partitions = estimate_num_partitions(
        signatures.sparkSession, signatures.count(), _ROWS_PER_PARTITION
    )
    keys = minhash.build_lsh_keys(
        signatures.select("node", "signature").repartition(num_partitions, "node")
    )
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return materialize(
        lookup(
            keys, materialize(buckets.filter(F.col("size") > 1), "buckets"), ["key"]
        ),
        "members",
    )


def find_near_pairs(members: DataFrame, nodes: DataFrame, slice_rows: int) -> DataFrame:
    """Return the distinct node pairs within the radius whose ``label`` differs, grouped into lists by ``cell`` pair.

    ``nodes`` must have a row with ``node``, ``label``, ``cell`` and ``signature`` for each node in ``members``.
    """
    labelled = materialize(
        members.select("key", "node").join(nodes.select("node", "label"), "node"),
        "labelled",
    )
    row_count = F.col("count")
    non_core_count = F.sum("count") - F.max("count")
    buckets = labelled.groupBy("key", "label").count().groupBy("key")
    buckets = buckets.agg(
        F.max_by("label", row_count).alias("core"),
        F.sum(row_count).alias("size"),
        F.ceil(non_core_count / slice_rows).alias("stray_slices"),
        F.ceil(F.max(row_count) / slice_rows).alias("core_slices"),
    )
    non_core_slices = F.col("stray_slices")
    total_slices = F.col("stray_slices") + F.col("core_slices")
    mixed_buckets, metrics = materialize_with_metrics(
        buckets.filter(non_core_slices > 0),
        "mixed",
        copies=F.sum(F.col("size") * non_core_slices),
    )
    num_partitions = estimate_num_partitions(
        members.sparkSession, 2 * (metrics["copies"] or 0), _ROWS_PER_PARTITION
    )

    in_core = F.col("label") == F.col("core")
    salt = F.xxhash64("node")
    slice_id = F.when(in_core, non_core_slices + F.pmod(salt, "core_slices")).otherwise(
        F.pmod(salt, non_core_slices)
    )
    other_slice = F.explode(
        F.sequence(
            F.lit(0), F.when(in_core, non_core_slices).otherwise(total_slices) - 1
        )
    )
    tiled = lookup(labelled, mixed_buckets, ["key"]).join(nodes.drop("label"), "node")
    tiled = tiled.select(
        "key",
        "node",
        "label",
        "cell",
        "signature",
        slice_id.alias("slice"),
        other_slice.alias("other"),
    )
    tile_hash = F.xxhash64(
        "key", F.least("slice", "other"), F.greatest("slice", "other")
    )
    return (
        tiled.withColumn("part", F.pmod(tile_hash, F.lit(num_partitions)))
        .groupBy("part")
        .applyInArrow(_join_tiles, PAIRS_SCHEMA)
    )


def _join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    key, slice_id, other_slice = (
        table[name].to_numpy() for name in ("key", "slice", "other")
    )
    low = np.minimum(slice_id, other_slice)
    high = np.maximum(slice_id, other_slice)
    order = np.lexsort((slice_id, high, low, key))
    key, slice_id, low, high = key[order], slice_id[order], low[order], high[order]
    node, label, cell = (
        table[name].to_numpy()[order] for name in ("node", "label", "cell")
    )
    signature = flatten_list_array(table["signature"])[0].reshape(-1, minhash.CHUNKS)[
        order
    ]

    # In a diagonal tile, compare each row with the later rows of its slice. Otherwise, cross join the two slices.
    tile_offsets = run_offsets(key, low, high)
    slice_offsets = run_offsets(key, low, high, slice_id)
    right_starts = np.where(
        low == high,
        np.arange(len(key)) + 1,
        np.repeat(slice_offsets[1:], np.diff(slice_offsets)),
    )
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - right_starts

    def find_matches(start: int, stop: int) -> np.ndarray:
        left = start + range_ids(pair_counts[start:stop])
        right = expand_ranges(right_starts[start:stop], pair_counts[start:stop])
        left, right = pairs = np.stack([left, right])[:, label[left] != label[right]]
        return pairs[
            :,
            minhash.is_first_match(
                signature.take(left, 0), signature.take(right, 0), key[left]
            ),
        ]

    for batch in slice_by_weight(pair_counts, _COMPARISONS_PER_BATCH):
        steps = slice_by_weight(pair_counts[batch], _COMPARISONS_PER_STEP)
        pairs = np.hstack(
            [
                find_matches(batch.start + step.start, batch.start + step.stop)
                for step in steps
            ]
        )
        yield _group_pairs_by_cell(node, cell, pairs)


def _group_pairs_by_cell(
    node: np.ndarray, cell: np.ndarray, pairs: np.ndarray
) -> pa.RecordBatch:
    pairs = np.where(cell[pairs[0]] <= cell[pairs[1]], pairs, pairs[::-1])
    left, right = pairs[:, np.lexsort(cell[pairs[::-1]])]
    offsets = run_offsets(cell[left], cell[right])
    return pa.record_batch(
        {
            "left_cell": cell[left[offsets[:-1]]],
            "right_cell": cell[right[offsets[:-1]]],
            "lefts": to_list_array(offsets, node[left]),
            "rights": to_list_array(offsets, node[right]),
        }
    )
