"""Per-seller reports based on ensemble scores. ``scores`` has one row per pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from secondsale.functions.scores import hard_label
from secondsale.operators.ordered import top_k_per_group


def best_prospects(scores: DataFrame, k: int = 20) -> DataFrame:
    """Return each seller's ``k`` customers most likely to buy again, breaking ties by ascending user id."""
    top_k = top_k_per_group(scores, ["seller_id"], [desc("score"), "user_id"], k)
    return top_k.select("seller_id", "place", "user_id", "score")


def expected_returns(scores: DataFrame, labelled_pairs: DataFrame) -> DataFrame:
    """Compute each seller's expected and predicted repeat buyer counts, along with its observed repeat rate."""
    forecast = scores.groupBy("seller_id").agg(
        count("*").alias("n_pairs"),
        F.sum("score").alias("expected_returns"),
        F.sum(hard_label(col("score"))).alias("n_predicted"),
    )
    observed_rates = labelled_pairs.groupBy("seller_id").agg(
        avg("label").alias("train_return_rate")
    )
    return forecast.join(observed_rates, "seller_id", "left")
