"""Two baseline scorers that need no training, used to benchmark the models.

Baseline ``a`` uses purchase frequency: n / (n + 2) for a customer's n purchases from the seller. Baseline
``b`` uses the seller's repeat-buyer rate: the fraction of its buyers with purchases on multiple days.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from secondsale.features.pairs import aggregate_pair_purchases
from secondsale.features.summary import summarize_purchases
from secondsale.functions.days import is_repeat
from secondsale.functions.scores import blend
from secondsale.operators.joins import lookup_join
from secondsale.schema import PAIR_KEY
from secondsale.sources.scratch import materialize

BASELINES = {"a": "a", "b": "b"}


def compute_purchase_frequency_scores(pair_purchases: DataFrame) -> DataFrame:
    """Compute baseline ``a`` for each pair with at least one purchase."""
    return pair_purchases.select(
        *PAIR_KEY, (col("buys") / (col("buys") + 2)).alias("score")
    )


def compute_repeat_buyer_scores(pair_purchases: DataFrame) -> DataFrame:
    """Compute baseline ``b`` for each seller with at least one buyer."""
    return pair_purchases.groupBy("seller_id").agg(
        (count_if(is_repeat()) / count("*")).alias("score")
    )


def build_baseline_score_tables(log: DataFrame) -> dict[str, DataFrame]:
    """Build the score tables for both baselines in a single pass over the log."""
    pair_purchases = materialize(aggregate_pair_purchases(summarize_purchases(log)))
    return {
        "a": compute_purchase_frequency_scores(pair_purchases),
        "b": compute_repeat_buyer_scores(pair_purchases),
    }


def attach_scores(df: DataFrame, score_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add one column per score table, filling missing scores with 0, and their blend as ``score``.

    Each score table is unique on its non-``score`` columns, the join keys, so the joins do not duplicate rows.
    """
    for name, scores in score_tables.items():
        join_keys = [column for column in scores.columns if column != "score"]
        df = lookup_join(df, scores.withColumnRenamed("score", name), join_keys)
    return df.fillna(0.0, list(score_tables)).withColumn("score", blend(*score_tables))
