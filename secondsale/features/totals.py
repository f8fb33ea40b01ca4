"""Additive purchase totals for categories, sellers and items, used for incremental updates.

Distinct buyer counts are not additive across batches, but counts of new buyers and new repeat buyers are.
These depend only on each user's own purchase history, so a batch's deltas require no work for other users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, explode, lit, when

from secondsale.features.categories import compute_listing_shares, add_seller_counts
from secondsale.features.demographics import compute_weighted_modes
from secondsale.features.sellers import aggregate_item_stats
from secondsale.functions.actions import sum_columns
from secondsale.operators.joins import lookup_join
from secondsale.schema import DEMOGRAPHICS, LISTING_KEY

# Grouping keys per grain. Each user has one profile, so the seller grain provides both totals and mode weights.
ALL_BUYER_GRAINS = {"category": ["cat_id"], "seller": ["seller_id", *DEMOGRAPHICS]}
CANDIDATE_GRAINS = {"item": ["seller_id", "item_id"], "listing": LISTING_KEY}
GRAINS = ALL_BUYER_GRAINS | CANDIDATE_GRAINS

KEYS = [*LISTING_KEY, *DEMOGRAPHICS]
MEASURES = ["sales", "buyers", "repeat_buyers"]


def compute_deltas(
    purchases: DataFrame, is_new: Column, resolved_profiles: DataFrame
) -> DataFrame:
    """Compute the deltas from new purchases at each ``grain``. Key columns not used by a grain are null.

    ``purchases`` needs ``is_candidate`` and the full history of users with new purchases. Other users are ignored.
    """

    def grain_key(name: str) -> Column:
        return when(
            col("grain").isin([grain for grain in GRAINS if name in GRAINS[grain]]),
            col(name),
        )

    def spans_multiple_days(condition: Column) -> Column:
        return F.min(when(condition, col("first_buy_day"))) < F.max(
            when(condition, col("last_buy_day"))
        )

    grains = when(col("is_candidate"), lit(list(GRAINS))).otherwise(
        lit(list(ALL_BUYER_GRAINS))
    )
    return (
        lookup_join(purchases, resolved_profiles, ["user_id"])
        .withColumn("grain", explode(grains))
        .groupBy("grain", *[grain_key(name).alias(name) for name in KEYS], "user_id")
        .agg(
            F.sum(when(is_new, col("buys"))).alias("sales"),
            bool_and(is_new).alias("is_new_buyer"),
            spans_multiple_days(lit(True)).alias("is_repeat"),
            spans_multiple_days(~is_new).alias("was_repeat"),
        )
        .filter("sales > 0")
        .groupBy("grain", *KEYS)
        .agg(
            F.sum("sales").alias("sales"),
            count_if("is_new_buyer").alias("buyers"),
            (count_if("is_repeat") - count_if("was_repeat")).alias("repeat_buyers"),
        )
    )


def compact_totals(totals: DataFrame) -> DataFrame:
    """Aggregate totals to one row per grain and key."""
    return totals.groupBy("grain", *KEYS).agg(*sum_columns(MEASURES))


def build_category_features(totals: DataFrame, presence: DataFrame) -> DataFrame:
    """Build the same table as ``stages.build_category_features`` from the deltas of all batches."""
    category_totals = (
        _select_grain(totals, "category")
        .groupBy("cat_id")
        .agg(*_prefixed_sums("cat", ["sales", "repeat_buyers"]))
    )
    return compute_listing_shares(
        _select_grain(totals, "listing").withColumnRenamed("sales", "buys"),
        add_seller_counts(category_totals, presence),
    )


def build_seller_features(totals: DataFrame, presence: DataFrame) -> DataFrame:
    """Build the same table as ``stages.build_seller_features`` from the deltas of all batches."""
    seller_totals = _select_grain(totals, "seller")
    measures = [*MEASURES, "favs", "carts"]
    actions = seller_totals.unionByName(presence, allowMissingColumns=True).fillna(
        0, measures
    )
    counts = actions.groupBy("seller_id").agg(*_prefixed_sums("seller", measures))
    item_stats = aggregate_item_stats(
        _select_grain(totals, "item")
        .groupBy(*GRAINS["item"])
        .agg(*sum_columns(MEASURES))
    )
    return counts.join(
        compute_weighted_modes(seller_totals, "sales"), "seller_id", "left"
    ).join(item_stats, "seller_id", "left")


def _select_grain(totals: DataFrame, grain: str) -> DataFrame:
    return totals.filter(col("grain") == grain).select(*GRAINS[grain], *MEASURES)


def _prefixed_sums(prefix: str, measures: list[str]) -> list[Column]:
    return [F.sum(name).alias(f"{prefix}_{name}") for name in measures]
