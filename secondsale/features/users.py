"""User-level activity aggregated across all sellers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from secondsale.features.pairs import (
    ACTIVITY_MEASURES,
    aggregate_activity_by_block,
    aggregate_pair_purchases,
)
from secondsale.functions.days import is_repeat
from secondsale.schema import PAIR_KEY


def user_totals(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count each user's actions, active days and sellers with a repeat purchase."""
    block_totals = aggregate_activity_by_block(activity, ["user_id"])
    repeat_pairs = (
        aggregate_pair_purchases(purchases).filter(is_repeat()).select(*PAIR_KEY)
    )
    return (
        block_totals.unionByName(repeat_pairs, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            *[F.sum(name).alias(f"user_{name}") for name in ACTIVITY_MEASURES],
            count("seller_id").alias("user_repeat_sellers"),
        )
    )
