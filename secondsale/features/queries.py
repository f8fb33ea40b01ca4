"""Feature table queries and their intermediate aggregations over a marketplace data directory.

Functions that persist tables write to ``output_dir``, overwriting the output of any previous run.
If it is omitted, they write to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from secondsale.features import (
    categories,
    demographics,
    history,
    pairs,
    sellers,
    stages,
    users,
)
from secondsale.features.summary import (
    LogSummary,
    summarize_activity,
    summarize_purchases,
)
from secondsale.operators.copies import explode_copies
from secondsale.plans.feature_build import (
    IMPUTED_DEMOGRAPHICS,
    USER_FEATURES,
    FeatureBuild,
    build_features,
    build_features_at,
)
from secondsale.plans.feature_refresh import FeatureStore
from secondsale.schema import DEMOGRAPHICS, PAIR_KEY
from secondsale.sources.scratch import output_folder
from secondsale.sources.tables import Marketplace

DEFAULT_CUTOFF = 1001


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller, repeat buyer and purchase counts for each category with at least one purchase."""
    log = Marketplace(spark, data_dir).log
    return categories.compute_category_totals(summarize_purchases(log), log)


def seller_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase, buyer, repeat buyer, favourite and add-to-cart counts per seller."""
    return sellers.compute_seller_totals(
        summarize_activity(Marketplace(spark, data_dir).log)
    )


def pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full log into action counts and active days per user-seller pair."""
    return pairs.pair_totals(summarize_activity(Marketplace(spark, data_dir).log))


def candidate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw purchase log rows for the training pairs."""
    market = Marketplace(spark, data_dir)
    return pairs.filter_pair_purchases(market.log, market.train_pairs)


def resolved_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate profiles to one row per user to prevent fan-out when joining to purchases."""
    return demographics.resolve_profiles(Marketplace(spark, data_dir).profiles)


def seller_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase-weighted modes of buyer age range and gender for each seller."""
    purchases = summarize_purchases(Marketplace(spark, data_dir).log)
    return demographics.compute_seller_modes(
        pairs.aggregate_pair_purchases(purchases), resolved_profiles(spark, data_dir)
    )


def imputed_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer age range and gender per training pair purchase, imputing nulls with the seller's modes."""
    market = Marketplace(spark, data_dir)
    profiles = demographics.resolve_profiles(market.profiles)
    imputed = demographics.impute_candidates(
        pairs.aggregate_pair_purchases(summarize_purchases(market.log)),
        market.train_pairs,
        profiles,
    )
    return explode_copies(imputed.withColumnRenamed("buys", "copies"), PAIR_KEY).select(
        *PAIR_KEY, *DEMOGRAPHICS
    )


def seller_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item sales and repeat buyer statistics per seller, using only training pair purchases."""
    market = Marketplace(spark, data_dir)
    purchases = pairs.mark_candidates(
        summarize_purchases(market.log), market.train_pairs
    )
    return sellers.compute_item_stats(purchases.filter("is_candidate"))


def _start_training_feature_build(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> FeatureBuild:
    market = Marketplace(spark, data_dir)
    output = output_folder(spark, output_dir)
    return FeatureBuild.start(market.log, market.profiles, market.train_pairs, output)


def pair_category_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return category share and category size statistics for the items each training pair purchased."""
    build = _start_training_feature_build(spark, data_dir, output_dir)
    return pairs.compute_basket_stats(
        build.purchases().filter("is_candidate"), build.categories()
    )


def category_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the category stage: sales shares and category totals for listings purchased by training pairs."""
    return _start_training_feature_build(spark, data_dir, output_dir).categories()


def seller_pair_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job through the seller stage: 23 features per pair, and demographics for the user stage."""
    return _start_training_feature_build(
        spark, data_dir, output_dir
    ).through_seller_stage()


def user_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run only the user stage, saving the imputed demographics and the user features derived from them."""
    market = Marketplace(spark, data_dir)
    output = output_folder(spark, output_dir)
    activity, purchases, _ = LogSummary.of(market.log)
    profiles = demographics.resolve_profiles(market.profiles)
    imputed = demographics.impute_candidates(
        pairs.aggregate_pair_purchases(purchases), market.train_pairs, profiles
    )
    imputed = output.save(IMPUTED_DEMOGRAPHICS, imputed)
    return output.save(
        USER_FEATURES,
        stages.user_features(users.user_totals(activity, purchases), imputed, profiles),
    )


def train_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full feature job and return every training pair with its label and 31 features."""
    return _start_training_feature_build(spark, data_dir, output_dir).features()


def train_test_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build training and test features in a single run so they are comparable for scoring."""
    market = Marketplace(spark, data_dir)
    combined_pairs = stages.combine_pair_sets(market.train_pairs, market.test_pairs)
    return build_features(
        market.log, market.profiles, combined_pairs, output_folder(spark, output_dir)
    )


def purchase_only_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build training features for models that expect pair features derived from purchases only."""
    market = Marketplace(spark, data_dir)
    output = output_folder(spark, output_dir)
    return build_features(
        market.log, market.profiles, market.train_pairs, output, purchases_only=True
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh stored training features from new batches, running an initial build if needed."""
    market = Marketplace(spark, data_dir)
    store = FeatureStore(output_folder(spark, output_dir))
    if not store.batches:
        store.build(market.log, market.profiles, market.train_pairs)
    return store.refresh(market.batches)


def label_pairs_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Label pairs with a purchase before the cutoff day by whether they purchased again on or after it."""
    return history.label_pairs(Marketplace(spark, data_dir).log, cutoff)


def feature_table_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build point-in-time features from events before the cutoff day, labelled with the subsequent outcome."""
    market = Marketplace(spark, data_dir)
    return build_features_at(
        market.log, market.profiles, cutoff, output_folder(spark, output_dir)
    )
