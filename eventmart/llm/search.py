"""Exact top-k inner product search: each query block is searched against the M-tree of every vector shard."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.arrays import expand_ranges, flatten_list_array, range_ids
from eventmart.llm.corpus import materialize_with_metrics
from eventmart.llm.mtree import MTree
from eventmart.session import shuffle_partitions


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` component to floor(scale * x), returning ``vec_id`` and ``vector``.

    Drops rows with a null id, null vectors, vectors with a null or non-finite component, and vectors whose norm
    is so large that their inner products could overflow 64 bits.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    # Null, NaN and infinite components all propagate through this sum and fail the comparison.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid_df = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 2048,
    page_size: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output format of :func:`quantize`. A query never matches the vector with its own id, and
    gets all candidates if there are fewer than ``k``. Ties go to the smaller ``vec_id``. Shorter vectors are
    zero-padded. Duplicate ids keep only their lexicographically smallest vector. If either input is empty, so is
    the result.

    Shards and blocks are hash-partitioned by id, so identical vectors do not cause skew, and a task holds about
    ``shard_rows`` vectors and ``block_rows`` queries at a time.
    """
    vectors, n_shards = _deduplicate_and_count_partitions(vectors, shard_rows)
    queries, n_blocks = _deduplicate_and_count_partitions(queries, block_rows)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), pa.array([], pa.int64()))
            )
        shard = shard.sort_by("vec_id")
        vec_ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        shard_matrix, query_matrix = _to_padded_matrices(
            shard["vector"], block["vector"]
        )
        indices, scores, _ = MTree(shard_matrix, page_size).search(
            query_matrix, k, pd.Index(vec_ids).get_indexer(query_ids)
        )
        hits = np.nonzero(indices >= 0)
        return pa.table(
            {
                "query_id": query_ids[hits[0]],
                "vec_id": vec_ids[indices[hits]],
                "score": scores[hits],
            }
        )

    # Set the task count explicitly: adaptive execution sizes partitions by bytes, but this stage is compute-bound.
    n_tasks = min(4 * n_shards * n_blocks, shuffle_partitions(vectors.sparkSession))
    left = vectors.select(
        "*",
        _hash_partition_id(n_shards).alias("shard"),
        _explode_partition_ids(n_blocks).alias("block"),
    )
    right = queries.select(
        "*",
        _explode_partition_ids(n_shards).alias("shard"),
        _hash_partition_id(n_blocks).alias("block"),
    )
    left, right = (
        df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
        for df in (left, right)
    )
    candidates = left.cogroup(right).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _deduplicate_and_count_partitions(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    deduplicated, metrics = materialize_with_metrics(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )
    return deduplicated, max(1, math.ceil(metrics["rows"] / rows_per_partition))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to matrices, zero-padded to a common width."""
    flattened = [flatten_list_array(column) for column in columns]
    width = max(lengths.max() for _, lengths in flattened)
    matrices = [np.zeros((len(lengths), width), np.int64) for _, lengths in flattened]
    for matrix, (values, lengths) in zip(matrices, flattened, strict=True):
        matrix[range_ids(lengths), expand_ranges(0, lengths)] = values
    return matrices
