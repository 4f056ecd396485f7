"""Tests for the shared operators against naive reference implementations."""

import random
import statistics
from collections import defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmart.operators import keys, markov, skew
from eventmart.operators.components import connected_components
from eventmart.operators.frames import from_rows
from eventmart.operators.median import exact_median
from eventmart.session import settings_applied
from tests.support import assert_same_rows, values

ROW_COUNT = 9000


@pytest.fixture
def crowded(spark, as_if_huge):
    """Yield a skewed DataFrame (1/3 key 0, 1/6 null keys) with AQE partition coalescing disabled."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 500 END AS key"
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(ROW_COUNT, numPartitions=8).selectExpr(
            "id", key_expr, "hash(id) % 50 AS moment"
        )


def max_partition_fraction(df) -> float:
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count")) / ROW_COUNT


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, crowded, how):
    lookup_df = spark.range(300).selectExpr("id AS key", "id * 2 AS found")
    assert_same_rows(
        skew.lookup(crowded, lookup_df, ["key"], how),
        crowded.join(lookup_df, "key", how),
    )


def test_lookup_distributes_hot_key_across_partitions(spark, crowded):
    lookup_df = spark.range(500).toDF("key")
    assert max_partition_fraction(crowded.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(skew.lookup(crowded, lookup_df, ["key"], "left")) < 0.2
    )


def test_skew_aware_windows_match_plain_windows_and_distribute_hot_key(crowded):
    order_columns = ["moment", "id"]
    window = Window.partitionBy("key").orderBy(*order_columns)
    lagged_df = skew.with_previous(crowded, ["key"], order_columns, ["id"])
    assert_same_rows(
        lagged_df, crowded.withColumn("previous", F.lag(F.struct("id")).over(window))
    )
    numbered_df = skew.with_row_number(crowded, ["key"], order_columns)
    assert_same_rows(
        numbered_df, crowded.withColumn("position", F.row_number().over(window))
    )
    assert max_partition_fraction(numbered_df.filter("position > 0")) < 0.2


def test_skew_aware_windows_skip_detection_when_hot_keys_are_provided(
    crowded, monkeypatch
):
    detected_hot_keys = skew.find_crowds(crowded, ["key"])
    monkeypatch.setattr(skew, "find_crowds", Mock(side_effect=AssertionError))
    window = Window.partitionBy("key").orderBy("id")
    expected = crowded.select(
        "*", F.lag(F.struct("moment")).over(window), F.row_number().over(window)
    ).collect()
    for hot_keys in (detected_hot_keys, skew.HotKeys.none()):
        lagged_df = skew.with_previous(crowded, ["key"], ["id"], ["moment"], hot_keys)
        assert_same_rows(
            skew.with_row_number(lagged_df, ["key"], ["id"], hot_keys), expected
        )


def test_large_tables_are_prefiltered_only_by_broadcastable_keys(spark):
    large_df = spark.range(5_000_000)
    assert values(
        skew.prefilter_by_keys(
            large_df, spark.range(6).selectExpr("id % 2 AS id"), "id"
        ),
        "id",
    ) == [0, 1]
    assert skew.prefilter_by_keys(large_df, spark.range(4_000_000), "id") is large_df


def test_surrogate_keys_are_unique_and_above_high_water_mark(spark):
    names_df = spark.range(5000, numPartitions=7).selectExpr(
        "CAST(id AS string) AS name"
    )
    dimension_keys = values(
        keys.assign_surrogate_keys(names_df, "name", "key", 2**33), "key"
    )
    row_keys = values(keys.number_rows(names_df, "key", 2**33), "key")
    assert all(
        len(set(new_keys)) == 5000 and new_keys[0] > 2**33
        for new_keys in (dimension_keys, row_keys)
    )
    assert dimension_keys[-1] < 2**33 + 7500


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(0)
    rows = [
        (size, rng.choice([0, 31, 32, rng.randrange(1024)]))
        for size in (*range(1, 40), 999)
        for _ in range(size)
    ]
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    medians_df = exact_median(
        from_rows(spark, rows, "size int, value bigint"), ["size"], "value", bits=10
    )
    assert_same_rows(
        medians_df,
        [
            (size, size, float(statistics.median(group)))
            for size, group in groups.items()
        ],
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star[1:]],
        pair,
        pair,
    ]
    edges_df = from_rows(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, low bigint"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("loop", [0.01, 0.999])
def test_hitting_probabilities_converge_in_few_iterations_with_self_loops(
    spark, monkeypatch, loop
):
    transitions = [
        ("a", "a", loop),
        ("a", "b", (1 - loop) / 2),
        ("b", "goal", 0.5),
        ("goal", "a", 1.0),
        ("lost", "end", 1.0),
    ]
    transitions_df = from_rows(
        spark, transitions, "state string, next_state string, probability double"
    )
    materialize_spy = Mock(wraps=markov.materialize_measured)
    monkeypatch.setattr(markov, "materialize_measured", materialize_spy)
    probabilities = dict(markov.hitting_probabilities(transitions_df, "goal").collect())
    assert (
        probabilities == pytest.approx({"a": 0.25, "b": 0.5, "goal": 1.0}, abs=1e-12)
        and materialize_spy.call_count <= 18
    )
