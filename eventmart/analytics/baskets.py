"""Market basket analysis of the actions that users perform on the same day."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clock
from eventmart.operators.skew import lookup
from eventmart.session import shuffle_partitions
from eventmart.sources.scratch import materialize_measured


def find_frequent_itemsets(
    facts: DataFrame, actions: DataFrame, min_support_percent: int = 2
) -> DataFrame:
    """Return the action type itemsets, of any size, that occur in at least ``min_support_percent`` of user-days.

    Baskets contain distinct action types, so their size is bounded by the action dimension.
    """
    user_actions = lookup(
        facts.select("user_key", clock.event_date(), "action_key"),
        actions,
        ["action_key"],
    )
    user_days = user_actions.groupBy("user_key", "event_date").agg(
        F.collect_set("action_type").alias("items")
    )
    baskets, metrics = materialize_measured(user_days.select("items"), "baskets")
    basket_count = metrics["rows"]
    min_baskets = -(-basket_count * min_support_percent // 100)
    # Subtract half a basket so floating-point error cannot exclude an itemset exactly at the threshold.
    min_support = (min_baskets - 0.5) / basket_count if basket_count else 1.0
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=shuffle_partitions(facts.sparkSession)
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("action_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )
