"""Point-in-time log filtering and labels derived from subsequent purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from secondsale.features.pairs import aggregate_pair_purchases
from secondsale.features.summary import summarize_purchases
from secondsale.schema import PAIR_KEY


def filter_before_cutoff(log: DataFrame, cutoff: int) -> DataFrame:
    return log.filter(col("time_stamp") < cutoff)


def label_pairs(log: DataFrame, cutoff: int) -> DataFrame:
    """Return pairs with a purchase before the cutoff, labelled 1 if they purchased again on or after it."""
    return (
        aggregate_pair_purchases(summarize_purchases(log))
        .filter(col("first_buy_day") < cutoff)
        .select(*PAIR_KEY, (col("last_buy_day") >= cutoff).cast("int").alias("label"))
    )
