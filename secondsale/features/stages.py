"""Pipeline stages that transform the log into the feature table: category, seller, user and final.

Candidates are the user-seller pairs to compute features for. Item statistics, category shares and
imputed demographics count only candidate purchases, so features are comparable only between pairs
built in the same run; see ``combine_pair_sets``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from secondsale.features.categories import (
    compute_category_totals,
    compute_listing_shares,
)
from secondsale.features.demographics import (
    impute_demographics,
    compute_seller_modes,
    with_user_demographics,
)
from secondsale.features.pairs import compute_basket_stats, aggregate_pair_purchases
from secondsale.features.sellers import compute_item_stats
from secondsale.operators.joins import find_hot_keys, lookup_join
from secondsale.schema import (
    FEATURES,
    PAIR_KEY,
    PAIR_COUNTS,
    SELLER_COUNTS,
    SELLER_PAIR_FEATURES,
    USER_COUNTS,
    USER_FEATURES,
)

TRAIN, TEST = "train", "test"


def combine_pair_sets(train_pairs: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Union the training and test pairs, tagging each row with its ``pair_set``. Test pairs have a null label."""
    train = train_pairs.select(lit(TRAIN).alias("pair_set"), *PAIR_KEY, "label")
    test = test_pairs.select(lit(TEST).alias("pair_set"), *PAIR_KEY)
    return train.unionByName(test, allowMissingColumns=True)


def build_category_features(
    flagged_purchases: DataFrame, presence: DataFrame
) -> DataFrame:
    """Compute sales shares and category totals for listings purchased by candidates."""
    return compute_listing_shares(
        flagged_purchases.filter("is_candidate"),
        compute_category_totals(flagged_purchases, presence),
    )


def build_seller_features(
    seller_counts: DataFrame, flagged_purchases: DataFrame, resolved_profiles: DataFrame
) -> DataFrame:
    """Build the 13 seller-level features for every seller in the log."""
    seller_modes = compute_seller_modes(flagged_purchases, resolved_profiles)
    item_stats = compute_item_stats(flagged_purchases.filter("is_candidate"))
    return seller_counts.join(seller_modes, "seller_id", "left").join(
        item_stats, "seller_id", "left"
    )


def seller_pair_features(
    candidates: DataFrame,
    pair_counts: DataFrame,
    flagged_purchases: DataFrame,
    category_features: DataFrame,
    seller_features: DataFrame,
) -> DataFrame:
    """Build the 23 seller, pair, item and category features per pair. ``candidates`` must be deduplicated."""
    basket_stats = compute_basket_stats(
        flagged_purchases.filter("is_candidate"), category_features
    )
    return (
        lookup_join(
            candidates.join(pair_counts, PAIR_KEY, "left").join(
                basket_stats, PAIR_KEY, "left"
            ),
            seller_features,
            ["seller_id"],
        )
        .fillna(0, SELLER_COUNTS + PAIR_COUNTS)
        .select(*PAIR_KEY, *SELLER_PAIR_FEATURES)
    )


def impute_buyer_demographics(
    flagged_purchases: DataFrame,
    seller_features: DataFrame,
    resolved_profiles: DataFrame,
) -> DataFrame:
    """Impute demographics for candidate purchases, returning one row per pair with its ``buys`` count."""
    return impute_demographics(
        aggregate_pair_purchases(flagged_purchases.filter("is_candidate")).select(
            *PAIR_KEY, "buys"
        ),
        seller_features,
        resolved_profiles,
    )


def user_features(
    user_counts: DataFrame, imputed: DataFrame, resolved_profiles: DataFrame
) -> DataFrame:
    """Build the eight features for every user in the log, plus ``user_clicks``, which the models don't use."""
    users = with_user_demographics(user_counts, imputed, resolved_profiles)
    return users.select("user_id", *USER_FEATURES, "user_clicks")


def assemble_features(
    pairs: DataFrame, user_features: DataFrame, pair_features: DataFrame
) -> DataFrame:
    """Join the 31 features onto ``pairs``, preserving all of its rows and columns."""
    hot_users = find_hot_keys(pairs, ["user_id"])
    # A pair can only be a hot key if its user is also a hot key.
    hot_pairs = find_hot_keys(pairs, PAIR_KEY) if hot_users else []
    enriched_pairs = lookup_join(
        pairs, user_features, ["user_id"], hot=hot_users
    ).fillna(0, USER_COUNTS)
    return lookup_join(enriched_pairs, pair_features, PAIR_KEY, hot=hot_pairs).select(
        *pairs.columns, *FEATURES
    )
