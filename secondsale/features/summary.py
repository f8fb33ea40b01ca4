"""The three views of the log from which all features are computed.

Each view contains only mergeable measures: counts, day bitmasks, and first and last days. Features are
therefore identical whether computed from projected raw log rows, a stored compacted view, or a union
of compacted views. Batch builds use the raw projections, so each aggregation benefits from column pruning
and partial aggregation before the shuffle. Incremental refreshes use compacted views and never rescan the log.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, lit, unix_date, when
from pyspark.sql.types import DateType

from secondsale.functions.actions import (
    ACTION_COUNTS,
    action_flags,
    is_action,
    is_purchase,
    sum_columns,
)
from secondsale.functions.days import day_bit, day_block, purchase_span
from secondsale.schema import CLICK, LISTING_KEY, PAIR_KEY


def summarize_activity(log: DataFrame) -> DataFrame:
    """Project log rows to action counts, day bitmasks and purchase spans, keyed by pair and day block.

    ``time_stamp`` may be an integer or a date column.
    """
    if isinstance(log.schema["time_stamp"].dataType, DateType):
        log = log.withColumn("time_stamp", unix_date("time_stamp"))
    buy_day = when(is_purchase(), col("time_stamp"))
    return log.select(
        *PAIR_KEY,
        day_block().alias("day_block"),
        *action_flags(),
        day_bit(is_action(CLICK)).alias("click_mask"),
        day_bit(is_purchase()).alias("buy_mask"),
        buy_day.alias("first_buy_day"),
        buy_day.alias("last_buy_day"),
    )


def summarize_purchases(log: DataFrame) -> DataFrame:
    """Project purchase events to purchase spans, keyed by user and listing."""
    return log.filter(is_purchase()).select(
        "user_id",
        *LISTING_KEY,
        lit(1).cast("long").alias("buys"),
        col("time_stamp").alias("first_buy_day"),
        col("time_stamp").alias("last_buy_day"),
    )


def summarize_seller_presence(log: DataFrame) -> DataFrame:
    """Project all log rows to favourite and add-to-cart counts, keyed by category and seller."""
    return log.select("cat_id", "seller_id", *action_flags()).drop("clicks", "buys")


def compact_activity(activity: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate action counts and day bitmasks to one row per key and day block."""
    mask_aggs = [bit_or(name).alias(name) for name in ("click_mask", "buy_mask")]
    return activity.groupBy(*keys, "day_block").agg(
        *sum_columns(ACTION_COUNTS), *mask_aggs
    )


def compact_purchases(purchases: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate to one row per user and listing. ``extra_cols`` must be functionally dependent on that key."""
    return purchases.groupBy("user_id", *LISTING_KEY, *extra_cols).agg(*purchase_span())


def compact_presence(presence: DataFrame) -> DataFrame:
    """Aggregate to one row per category and seller."""
    return presence.groupBy("cat_id", "seller_id").agg(*sum_columns(["favs", "carts"]))


class LogSummary(NamedTuple):
    """The activity, purchase and seller-category presence views. Each may contain duplicate keys."""

    activity: DataFrame
    purchases: DataFrame
    presence: DataFrame

    @classmethod
    def of(cls, log: DataFrame) -> LogSummary:
        return cls(
            summarize_activity(log),
            summarize_purchases(log),
            summarize_seller_presence(log),
        )
