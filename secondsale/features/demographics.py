"""Compute per-seller age range and gender modes from user profiles and use them to impute missing values.

Only null counts as missing; every code, including 0, is a valid value. The two attributes are resolved
independently, and ties are always broken by the smallest code.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, mode

from secondsale.operators.joins import lookup_join, semi_join
from secondsale.operators.votes import weighted_mode
from secondsale.schema import (
    DEMOGRAPHICS,
    PAIR_KEY,
    SELLER_DEMOGRAPHICS,
    USER_DEMOGRAPHICS,
)


def resolve_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles to one row per user, taking the mode of each attribute."""
    return profiles.groupBy("user_id").agg(
        *[mode(name, deterministic=True).alias(name) for name in DEMOGRAPHICS]
    )


def compute_seller_modes(
    purchases: DataFrame, resolved_profiles: DataFrame
) -> DataFrame:
    """Compute the most common buyer age range and gender per seller, weighted by purchase count."""
    return compute_weighted_modes(
        lookup_join(
            purchases.select(*PAIR_KEY, "buys"), resolved_profiles, ["user_id"]
        ),
        "buys",
    )


def compute_weighted_modes(df: DataFrame, weight_col: str) -> DataFrame:
    """Like ``compute_seller_modes``, but for rows that already include the buyer's age range and gender."""
    return weighted_mode(
        df, "seller_id", weight_col, dict(zip(DEMOGRAPHICS, SELLER_DEMOGRAPHICS))
    )


def impute_demographics(
    df: DataFrame, seller_modes: DataFrame, resolved_profiles: DataFrame
) -> DataFrame:
    """Add user demographics to user-seller rows, filling missing values with the seller's modes."""
    with_modes = lookup_join(
        df, seller_modes.select("seller_id", *SELLER_DEMOGRAPHICS), ["seller_id"]
    )
    imputed_cols = {
        name: coalesce(name, mode_col)
        for name, mode_col in zip(DEMOGRAPHICS, SELLER_DEMOGRAPHICS)
    }
    return (
        lookup_join(with_modes, resolved_profiles, ["user_id"])
        .withColumns(imputed_cols)
        .drop(*SELLER_DEMOGRAPHICS)
    )


def impute_candidates(
    pair_purchases: DataFrame, pairs: DataFrame, resolved_profiles: DataFrame
) -> DataFrame:
    """Impute demographics for candidate purchases. Input and output have one row per pair, with a ``buys`` count."""
    purchase_counts = pair_purchases.select(*PAIR_KEY, "buys")
    return impute_demographics(
        semi_join(purchase_counts, pairs, PAIR_KEY),
        compute_seller_modes(purchase_counts, resolved_profiles),
        resolved_profiles,
    )


def with_user_demographics(
    users: DataFrame, imputed: DataFrame, resolved_profiles: DataFrame
) -> DataFrame:
    """Add age range and gender to a table with one row per user.

    Uses the mode over the user's imputed candidate purchases, weighted by ``buys``, falling back to the profile.
    """
    user_modes = weighted_mode(
        imputed, "user_id", "buys", dict(zip(DEMOGRAPHICS, USER_DEMOGRAPHICS))
    )
    return (
        users.join(user_modes, "user_id", "left")
        .join(resolved_profiles, "user_id", "left")
        .withColumns(
            {
                user_col: coalesce(user_col, name)
                for name, user_col in zip(DEMOGRAPHICS, USER_DEMOGRAPHICS)
            }
        )
        .drop(*DEMOGRAPHICS)
    )
