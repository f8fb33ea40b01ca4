"""Seller-level features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from secondsale.functions.actions import sum_columns
from secondsale.functions.days import is_repeat, purchase_span


def compute_seller_totals(activity: DataFrame) -> DataFrame:
    """Compute purchase, buyer, repeat buyer, favourite and add-to-cart counts per seller."""
    # Only purchase rows need a user ID, so the rest pre-aggregate to one row per seller before the shuffle.
    buyer = when(col("buys") > 0, col("user_id")).alias("buyer")
    return (
        activity.groupBy("seller_id", buyer)
        .agg(*purchase_span(), *sum_columns(["favs", "carts"]))
        .groupBy("seller_id")
        .agg(
            F.sum("buys").alias("seller_sales"),
            count("buyer").alias("seller_buyers"),
            count_if(is_repeat()).alias("seller_repeat_buyers"),
            F.sum("favs").alias("seller_favs"),
            F.sum("carts").alias("seller_carts"),
        )
    )


def max_min_mean_aggs(column: str, prefix: str) -> list[Column]:
    """Return aggregate expressions for the max, min and mean of a column."""
    return [
        F.max(column).alias(f"{prefix}_max"),
        F.min(column).alias(f"{prefix}_min"),
        avg(column).alias(f"{prefix}_mean"),
    ]


def compute_item_stats(candidate_purchases: DataFrame) -> DataFrame:
    """Compute each seller's max, min and mean sales and repeat buyers per item from candidate purchases."""
    return aggregate_item_stats(
        candidate_purchases.groupBy("seller_id", "item_id", "user_id")
        .agg(*purchase_span())
        .groupBy("seller_id", "item_id")
        .agg(F.sum("buys").alias("sales"), count_if(is_repeat()).alias("repeat_buyers"))
    )


def aggregate_item_stats(item_totals: DataFrame) -> DataFrame:
    """Compute per-seller ``sales`` and ``repeat_buyers`` statistics from one row per seller and item."""
    return item_totals.groupBy("seller_id").agg(
        *max_min_mean_aggs("sales", "item_sales"),
        *max_min_mean_aggs("repeat_buyers", "item_repeat"),
    )
