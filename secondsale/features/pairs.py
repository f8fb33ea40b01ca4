"""User-seller pair features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from secondsale.features.categories import CATEGORY_TOTAL_COLUMNS
from secondsale.features.sellers import max_min_mean_aggs
from secondsale.features.summary import compact_purchases
from secondsale.functions.actions import ACTION_COUNTS, is_purchase, sum_columns
from secondsale.functions.days import count_days_in_block, purchase_span
from secondsale.operators.joins import (
    find_hot_keys,
    lookup_join,
    semi_join,
    bloom_prefilter,
)
from secondsale.schema import LISTING_KEY, PAIR_KEY

ACTIVITY_MEASURES = [*ACTION_COUNTS, "click_days", "buy_days"]


def aggregate_activity_by_block(activity: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate action counts and distinct days per key and day block. All measures are additive across blocks."""
    return activity.groupBy(*keys, "day_block").agg(
        *sum_columns(ACTION_COUNTS),
        count_days_in_block("click_mask").alias("click_days"),
        count_days_in_block("buy_mask").alias("buy_days"),
    )


def pair_totals(activity: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Sum action counts, click days and purchase days per pair, optionally restricted to the pairs in ``only``."""
    if only is None:
        blocks = aggregate_activity_by_block(activity, PAIR_KEY)
    else:
        # Bloom-filter out most other pairs before the first shuffle; join exactly once aggregation has shrunk hot keys.
        blocks = aggregate_activity_by_block(
            bloom_prefilter(activity, only, PAIR_KEY), PAIR_KEY
        ).join(only.distinct(), PAIR_KEY)
    return blocks.groupBy(*PAIR_KEY).agg(
        *[F.sum(name).alias(f"pair_{name}") for name in ACTIVITY_MEASURES]
    )


def purchase_only_totals(activity: DataFrame, only: DataFrame) -> DataFrame:
    """Compute ``pair_totals`` from purchases only: click days equal purchase days, and other action counts are 0."""
    zero = lit(0).cast("long")
    return pair_totals(activity.filter(col("buys") > 0), only).withColumns(
        {
            "pair_click_days": col("pair_buy_days"),
            "pair_clicks": zero,
            "pair_favs": zero,
            "pair_carts": zero,
        }
    )


def aggregate_pair_purchases(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count and the first and last purchase day for each pair with a purchase."""
    return purchases.groupBy(*PAIR_KEY).agg(*purchase_span())


def filter_pair_purchases(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter the log to purchase rows for the given pairs."""
    purchases = log.filter(is_purchase())
    return semi_join(purchases, pairs, PAIR_KEY, find_hot_keys(purchases, PAIR_KEY))


def mark_candidates(purchases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aggregate purchases per user and listing, flagging rows that match ``pairs`` with ``is_candidate``."""
    candidates = (
        pairs.select(*PAIR_KEY).distinct().withColumn("is_candidate", lit(True))
    )
    return lookup_join(compact_purchases(purchases), candidates, PAIR_KEY).fillna(
        {"is_candidate": False}
    )


def compute_basket_stats(
    candidate_purchases: DataFrame, category_features: DataFrame
) -> DataFrame:
    """Aggregate features over each pair's purchased listings. Expects one purchase row per user and listing.

    Listings are weighted equally regardless of purchase count, and the maximum of each category total
    is computed independently.
    """
    listings = lookup_join(
        candidate_purchases.select("user_id", *LISTING_KEY),
        category_features,
        LISTING_KEY,
    )
    baskets = listings.groupBy(*PAIR_KEY).agg(
        *max_min_mean_aggs("item_share", "share"),
        *[F.max(name).alias(f"{name}_max") for name in CATEGORY_TOTAL_COLUMNS],
    )
    # Clamp the mean to [min, max]: averaging equal shares can add floating-point error that scaling would amplify.
    return baskets.withColumn(
        "share_mean", least("share_max", greatest("share_min", "share_mean"))
    )
