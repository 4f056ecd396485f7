"""Tests that approximate queries stay within their error bounds relative to exact results."""

import math

import pytest

from eventmart.catalog import QUERIES
from eventmart.maintenance import summaries
from eventmart.quality import staging_reports
from tests.support import run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        SELECT grain, date_trunc(grain, event_timestamp)::DATE, count(*), count(DISTINCT user_key)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM fact_user_actions) GROUP BY ALL
        """,
    )
    estimated = QUERIES["approx_active_users"](spark, data_dir).collect()
    for (*actual, approx_users), (*expected, exact_users) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert actual == expected
        assert approx_users >= 1 and abs(approx_users - exact_users) <= max(
            2, 0.05 * exact_users
        )


def test_merged_sketches_deduplicate_users_across_loads(spark, warehouse):
    sketches = summaries.DAILY_USER_SKETCHES
    for start_key in (0, 100_000):
        users_df = spark.range(start_key, start_key + 200_000).toDF("user_key")
        facts_df = users_df.selectExpr(
            "user_key", "TIMESTAMP_NTZ '2024-03-10' AS event_timestamp"
        )
        summaries.merge_once(warehouse, sketches, facts_df, f"from {start_key}")
    periods = summaries.estimate_active_users(
        summaries.read_summary(warehouse.snapshot(), sketches)
    ).collect()
    assert [(row.events, row.approx_users) for row in periods] == [
        (400_000, pytest.approx(300_000, rel=0.05))
    ] * 3


def test_approx_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        "SELECT device, list((epoch_us(load_ts) - epoch_us(event_timestamp)) / 1e6) FROM stg_logs GROUP BY device",
    )
    estimated = {
        row.device: row
        for row in QUERIES["approx_load_delay_quantiles"](spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for device, delays in exact:
        delays.sort()
        _, row_count, *estimates = estimated[device]
        assert row_count == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.001) * row_count))
            max_rank = min(row_count, math.ceil((quantile + 0.001) * row_count + 1))
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_heavy_hitters_match_users_meeting_frequency_threshold(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        SELECT user_id, count(*) AS own, sum(count(*)) OVER () AS total
        FROM stg_logs GROUP BY user_id QUALIFY own * 1000 >= total
        """,
    )
    assert sorted(QUERIES["approx_heavy_users"](spark, data_dir).collect()) == sorted(
        exact
    )


@pytest.mark.parametrize("is_heavy", ["id < 200", "id >= 199800", "id % 1000 = 0"])
def test_heavy_hitter_at_threshold_is_detected_in_any_row_order(spark, is_heavy):
    staging_df = spark.range(200_000, numPartitions=7).selectExpr(
        f"if({is_heavy}, 'heavy', string(id)) AS user_id"
    )
    assert staging_reports.find_heavy_hitter_users(staging_df).collect() == [
        ("heavy", 200, 200_000)
    ]
