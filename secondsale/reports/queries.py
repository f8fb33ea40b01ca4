"""Predefined reports over a marketplace data directory."""

from pyspark.sql import DataFrame, SparkSession

from secondsale.learning.queries import prepare_scoring
from secondsale.plans.workflow import SCORES, score_saved_features
from secondsale.reports import audience, consistency, loyalty, prospects
from secondsale.sources.scratch import output_folder
from secondsale.sources.tables import Marketplace


def input_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations across the log, profiles and pairs, for review before building features."""
    market = Marketplace(spark, data_dir)
    return consistency.consistency_report(
        market.log, market.profiles, market.train_pairs, market.test_pairs
    )


def top_sellers_by_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 sellers with the most repeat buyers."""
    return loyalty.top_sellers(Marketplace(spark, data_dir).log)


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling listings in each category."""
    return loyalty.top_listings(Marketplace(spark, data_dir).log)


def category_seller_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each category's repeat buyers return to the same seller and how many switch."""
    return loyalty.category_loyalty(Marketplace(spark, data_dir).log)


def seller_action_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's conversion from clicks, cart additions and favourites to purchases and repeat purchases."""
    return loyalty.action_conversion(Marketplace(spark, data_dir).log)


def peak_day_new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers each seller acquired on the peak sales day, and how many are known to have returned."""
    market = Marketplace(spark, data_dir)
    return loyalty.peak_day_buyers(market.log, market.train_pairs)


def seller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention of each seller's buyers, starting from their first purchase with that seller."""
    return loyalty.cohort_retention(Marketplace(spark, data_dir).log)


def repeat_rate_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat rate of training pairs by age range and gender, separating reported and imputed values."""
    market = Marketplace(spark, data_dir)
    return loyalty.returns_by_demographics(
        market.log, market.profiles, market.train_pairs
    )


def approx_seller_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's distinct visitors and buyers, for logs too large for exact counts."""
    return audience.seller_audience(Marketplace(spark, data_dir).log)


def approx_category_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches per category, merge the incremental batches, and estimate each period's reach."""
    market = Marketplace(spark, data_dir)
    reach = audience.CategoryReach(output_folder(spark, output_dir) / "category_reach")
    reach.add_log(market.log)
    reach.add_batches(market.batches)
    return reach.estimates()


def top_prospects_per_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ensemble, then store the scores of all test pairs and each seller's top 20 prospects."""
    output = prepare_scoring(spark, data_dir, output_dir)
    return (output / SCORES).save(
        "top_prospects", prospects.best_prospects(score_saved_features(output))
    )


def expected_returns_by_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ensemble, store the scores of all test pairs, and forecast each seller's returning customers."""
    scores = score_saved_features(prepare_scoring(spark, data_dir, output_dir))
    return prospects.expected_returns(scores, Marketplace(spark, data_dir).train_pairs)
