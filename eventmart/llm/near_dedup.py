"""Near-duplicate clustering by a multi-index Hamming join of MinHash signatures, verified on full shingle sets.

1. Collapse documents with identical shingle sets into one node, identified by their smallest id.
2. Verify each node against the nearest of its bucket leaders. This connects most of a near-duplicate cluster
   with one comparison per member.
3. Use the Hamming join to find all pairs within the radius that are not yet connected, and verify them all.
4. Compute the clusters as the connected components of the verified edges.

For verification, nodes are partitioned into *cells* of bounded size that co-locate likely matches. A text is shuffled
once per cell in which it has candidates, rather than once per pair, and only a spanning forest is returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm import minhash
from eventmart.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    flatten_list_array,
    run_offsets,
)
from eventmart.llm.corpus import (
    estimate_num_partitions,
    materialize,
    materialize_with_metrics,
    select_texts,
)
from eventmart.llm.hamming_join import find_near_pairs, find_shared_buckets
from eventmart.operators.components import connected_components
from eventmart.operators.skew import lookup

MAX_MISS_PROBABILITY = 1e-3
# Sets a minimum node weight (cell capacity divided by this), which bounds the number of pairs between two cells.
_NODES_PER_CELL = 128
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    slice_rows: int = 500,
    cell_shingles: int = 64_000,
) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by a Jaccard similarity of at least ``percent``.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` (whether that equals ``doc_id``).

    A text with fewer than ``shingle_words`` words has one shingle. Null and blank texts have none and never match,
    nor do rows with a null id. Rows with the same id always share a cluster, which includes the near-duplicates of
    each of their texts. ``slice_rows`` and ``cell_shingles`` limit the load per task and do not affect the result.
    """
    if minhash.miss_probability(percent / 100) > MAX_MISS_PROBABILITY:
        raise ValueError(
            f"The signature radius would miss too many pairs at a similarity of {percent}%."
        )
    texts = select_texts(docs)
    sketches = materialize(minhash.compute_sketches(texts, shingle_words), "sketches")
    valid_sketches = sketches.where(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    canonical_ids = valid_sketches.groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    canonical_ids = materialize(
        canonical_ids.where(F.col("copies") > 1).drop("copies"), "firsts"
    )
    node = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias(
        "node"
    )

    canonical_sketches = lookup(
        valid_sketches, canonical_ids, ["set_id"], "left"
    ).where(node == F.col("doc_id"))
    aliases = _alias_conflicting_ids(sketches)
    canonical_sketches = lookup(
        canonical_sketches, aliases.drop("set_id"), _ROW_KEY_COLUMNS, "left"
    )
    node_sketches = canonical_sketches.groupBy(
        F.coalesce("alias", "doc_id").alias("node")
    )
    node_sketches = node_sketches.agg(
        F.max(F.struct("n_shingles", "signature", *_ROW_KEY_COLUMNS)).alias("set")
    )
    bucket_members, nodes = _find_candidates(
        materialize(node_sketches.select("node", "set.*"), "sets"), cell_shingles
    )
    node_texts = _get_node_texts(texts, nodes)

    initial_clusters = connected_components(
        _verify_pairs(_pair_with_leaders(nodes), node_texts, shingle_words, percent)
    )
    labelled = nodes.join(initial_clusters, "node", "left").withColumn(
        "label", F.coalesce("low", "node")
    )
    remaining_pairs = find_near_pairs(
        bucket_members,
        materialize(labelled.select("node", "label", "cell", "signature"), "labels"),
        slice_rows,
    )
    edges = initial_clusters.unionByName(
        _verify_pairs(remaining_pairs, node_texts, shingle_words, percent)
    )
    clusters = connected_components(_resolve_aliases(edges, aliases, canonical_ids))

    doc_nodes = lookup(sketches, canonical_ids, ["set_id"], "left").select(
        "doc_id", "n_shingles", node
    )
    component = F.coalesce("low", "node")
    return lookup(
        materialize(doc_nodes, "documents"), clusters, ["node"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _alias_conflicting_ids(sketches: DataFrame) -> DataFrame:
    """Return the texts that share an id with a different text, each with a surrogate node id in ``alias``."""
    ids = sketches.groupBy("doc_id").agg(
        (F.min("text_hash") != F.max("text_hash")).alias("shared")
    )
    conflicts = lookup(
        sketches,
        materialize(ids.where("shared").dropna(), "ids"),
        ["doc_id"],
        "left_semi",
    )
    return materialize(
        conflicts.select(
            *_ROW_KEY_COLUMNS, "set_id", F.xxhash64(*_ROW_KEY_COLUMNS).alias("alias")
        ).distinct(),
        "namesakes",
    )


def _resolve_aliases(
    edges: DataFrame, aliases: DataFrame, canonical_ids: DataFrame
) -> DataFrame:
    """Map aliases back to document ids, and link each such id to the canonical document of each of its texts."""
    for endpoint in ("node", "low"):
        alias_map = aliases.select(F.col("alias").alias(endpoint), "doc_id")
        edges = (
            lookup(edges, alias_map, [endpoint], "left")
            .withColumn(endpoint, F.coalesce("doc_id", endpoint))
            .drop("doc_id")
        )
    canonical_edges = lookup(aliases, canonical_ids, ["set_id"]).selectExpr(
        "doc_id AS node", "first AS low"
    )
    edges = edges.unionByName(canonical_edges).where(F.col("node") != F.col("low"))
    return edges.select(
        F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")
    )


def _get_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one text per node, deduplicated because duplicate rows would all be shuffled to the same cell."""
    joined = texts.withColumn("text_hash", F.xxhash64("text")).join(
        nodes.select(*_ROW_KEY_COLUMNS, "node"), _ROW_KEY_COLUMNS
    )
    node_texts, metrics = materialize_with_metrics(
        joined.select("node", "text"), "texts"
    )
    return (
        materialize(node_texts.dropDuplicates(["node"]), "texts")
        if metrics["rows"] > nodes.count()
        else node_texts
    )


def _find_candidates(
    node_sketches: DataFrame, cell_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of shared buckets, and those nodes with their ``leaders``, ``cell`` and ``lane``."""
    bucket_members = find_shared_buckets(node_sketches)
    leaders = bucket_members.groupBy("node").agg(
        F.collect_set("leader").alias("leaders"), F.min("leader").alias("home")
    )
    weight = F.greatest("n_shingles", F.lit(cell_shingles // _NODES_PER_CELL))
    nodes, metrics = materialize_with_metrics(
        leaders.join(node_sketches, "node"), "nodes", weight=F.sum(weight)
    )
    num_cells = estimate_num_partitions(
        node_sketches.sparkSession, metrics["weight"] or 0, cell_shingles
    )

    salt_counts = nodes.groupBy("home").agg(
        F.ceil(F.sum(weight) / cell_shingles).alias("slices")
    )
    assignments = lookup(
        nodes,
        materialize(salt_counts.where(F.col("slices") > 1), "homes"),
        ["home"],
        "left",
    )
    cell = F.pmod(
        F.xxhash64("home", F.pmod(F.xxhash64("node"), "slices")), F.lit(num_cells)
    )
    assignments = assignments.withColumns(
        {"cell": cell, "lane": F.pmod(F.xxhash64("node"), F.lit(num_cells))}
    )
    return bucket_members, materialize(
        assignments.select(
            "node", *_ROW_KEY_COLUMNS, "signature", "leaders", "cell", "lane"
        ),
        "cells",
    )


def _pair_with_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each node with its nearest bucket leader within the radius, using the Hamming join's output schema.

    Cells offer no benefit with one candidate per node, so pairs are partitioned by the evenly distributed ``lane``.
    """
    members = nodes.select(
        "node", "lane", "signature", F.explode("leaders").alias("leader")
    )
    leaders = nodes.select(
        F.col("node").alias("leader"), F.col("signature").alias("its_signature")
    )
    pairs = lookup(members.where(F.col("leader") != F.col("node")), leaders, ["leader"])
    candidate = F.struct(
        minhash.hamming_distance(F.col("signature"), F.col("its_signature")).alias(
            "distance"
        ),
        "leader",
    )
    nearest = (
        pairs.select("node", "lane", candidate.alias("offer"))
        .groupBy("node", "lane")
        .agg(F.min("offer").alias("best"))
    )
    return nearest.where(F.col("best.distance") <= minhash.RADIUS).selectExpr(
        "lane AS left_cell",
        "lane AS right_cell",
        "array(best.leader) AS lefts",
        "array(node) AS rights",
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Verify pairs on their full shingle sets. Returns a spanning forest of the matches as ``(node, low)`` edges."""

    def build_spanning_forest(pair_lists: pa.Table, texts: pa.Table) -> pa.Table:
        ids, row_indices = np.unique(texts["node"].to_numpy(), return_index=True)
        left, right = (
            np.searchsorted(ids, flatten_list_array(pair_lists[side])[0])
            for side in ("lefts", "rights")
        )
        roots = _connect_similar(
            *minhash.build_shingle_sets(texts["text"].take(row_indices), shingle_words),
            left,
            right,
            percent,
        )
        is_non_root = roots < np.arange(len(ids))
        return pa.table({"node": ids[is_non_root], "low": ids[roots[is_non_root]]})

    pairs = materialize(pairs, "pairs")
    cell_cols = ["left_cell", "right_cell"]
    distinct_nodes = F.array_distinct(
        F.flatten(F.collect_list(F.array_union("lefts", "rights")))
    )
    cell_nodes = (
        pairs.groupBy(*cell_cols)
        .agg(distinct_nodes.alias("nodes"))
        .select(*cell_cols, F.explode("nodes").alias("node"))
    )
    cogrouped = pairs.groupBy(*cell_cols).cogroup(
        materialize(cell_nodes, "needed").join(node_texts, "node").groupBy(*cell_cols)
    )
    return materialize(
        cogrouped.applyInArrow(build_spanning_forest, "node bigint, low bigint"),
        "links",
    )


def _connect_similar(
    shingles: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Merge similar pairs and return the lowest index in each set's component. Skips already connected pairs."""
    codes, uniques = pd.factorize(shingles)
    offsets = lengths_to_offsets(sizes)
    in_current_set = np.zeros(len(uniques), bool)
    roots = np.arange(len(sizes))
    order = np.argsort(left)
    group_offsets = run_offsets(left[order])
    for current, candidates in zip(
        left[order[group_offsets[:-1]]],
        np.split(right[order], group_offsets[1:-1]),
        strict=True,
    ):
        candidates = candidates[roots[candidates] != roots[current]]
        current_codes = codes[offsets[current] : offsets[current + 1]]
        in_current_set[current_codes] = True
        is_shared = in_current_set[
            codes[expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_set[current_codes] = False
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * intersection_sizes
            >= percent * (sizes[current] + sizes[candidates] - intersection_sizes)
        ]
        if len(matches):
            roots_to_merge = roots[np.append(matches, current)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
