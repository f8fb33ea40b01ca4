"""Predefined evaluation queries over a marketplace data directory.

Queries that evaluate scores use the training-free baselines ``a`` and ``b``; see ``baselines``. The same
functions in ``metrics`` also apply to the out-of-fold scores saved by a training run.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from secondsale.evaluation import diagnostics, metrics
from secondsale.evaluation.baselines import (
    BASELINES,
    attach_scores,
    build_baseline_score_tables,
    compute_purchase_frequency_scores,
)
from secondsale.features.pairs import aggregate_pair_purchases
from secondsale.features.queries import train_feature_table, train_test_feature_table
from secondsale.features.summary import summarize_purchases
from secondsale.functions.scores import hard_label
from secondsale.learning.calibration import calibrate_out_of_fold
from secondsale.learning.folds import (
    FOLD_KEYS,
    FOLDS,
    expand_to_training_folds,
    assign_folds_with_counts,
)
from secondsale.operators.copies import count_copies, explode_copies
from secondsale.schema import PAIR_KEY
from secondsale.session import run_concurrently
from secondsale.sources.literal import literal_table
from secondsale.sources.scratch import materialize, output_folder
from secondsale.sources.tables import Marketplace


def _score_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    market = Marketplace(spark, data_dir)
    folds, score_tables = run_concurrently(
        spark,
        lambda: assign_folds_with_counts(market.train_pairs),
        lambda: build_baseline_score_tables(market.log),
    )
    return attach_scores(folds, score_tables)


def _scores_by_model(
    spark: SparkSession, data_dir: str, models: dict[str, str] = BASELINES
) -> DataFrame:
    return metrics.unpivot_scores(
        _score_folds(spark, data_dir), ["fold", "label", "copies"], models
    )


def _get_blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    market = Marketplace(spark, data_dir)
    scored = attach_scores(
        count_copies(market.train_pairs), build_baseline_score_tables(market.log)
    )
    return scored.withColumn("model", lit("blend"))


def roc_curve_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve points for each baseline and fold."""
    return metrics.compute_roc_curve(
        _scores_by_model(spark, data_dir), ["model", "fold"]
    )


def auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each baseline and fold."""
    return metrics.auc(_scores_by_model(spark, data_dir), ["model", "fold"])


def approx_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-fold AUC of the blended baselines using bounded-size quantile sketches."""
    return metrics.approximate_auc(_score_folds(spark, data_dir), ["fold"])


def blend_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUC of the blended baselines with that of the best single baseline on each fold."""
    group_cols = ["model", "fold"]
    scores = _scores_by_model(spark, data_dir, BASELINES | {"blend": "score"})
    n_rows = col("n_pos") + col("n_neg")
    model_metrics = (
        metrics.compute_operating_points(
            metrics.compute_score_histogram(scores, group_cols), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            (F.sum(n_rows * col("score")) / F.sum(n_rows)).alias("mean_score"),
            metrics.area_under_curve().alias("auc"),
        )
    )
    is_blend = col("model") == "blend"
    return model_metrics.groupBy("fold").agg(
        *[
            F.max(when(is_blend, col(name))).alias(name)
            for name in ("n_rows", "mean_score", "auc")
        ],
        F.max(when(~is_blend, col("auc"))).alias("best_single_auc"),
    )


def training_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's confusion matrix on the training split of each fold."""
    predictions = _scores_by_model(spark, data_dir).withColumn(
        "predicted", hard_label(col("score"))
    )
    holdout_counts = metrics.compute_confusion_counts(predictions, ["model", "fold"])
    model_fold_grid = literal_table(
        spark, itertools.product(BASELINES, FOLDS), "model string, fold int"
    )
    return (
        expand_to_training_folds(holdout_counts)
        .unionByName(model_fold_grid, allowMissingColumns=True)
        .groupBy("model", "fold")
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in metrics.CONFUSION_COUNTS
            ]
        )
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each fold's blended baseline scores to probabilities using a sigmoid fitted on the other folds."""
    raw_scores = materialize(
        _score_folds(spark, data_dir).select(
            *FOLD_KEYS, "copies", col("score").alias("raw_score")
        )
    )
    return explode_copies(calibrate_out_of_fold(raw_scores), FOLD_KEYS)


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every threshold, since 0.5 misses most repeat buyers when they are rare."""
    return metrics.sweep_thresholds(
        _get_blended_scores(spark, data_dir), ["model"]
    ).drop("model")


def score_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat-buyer count, lift and mean score for each score decile."""
    return metrics.compute_lift_deciles(
        _get_blended_scores(spark, data_dir), ["model"], PAIR_KEY
    ).drop("model")


def auc_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-seller AUC of baseline ``a``, since a global AUC hides within-seller ranking quality."""
    market = Marketplace(spark, data_dir)
    scored = attach_scores(
        count_copies(market.train_pairs),
        {
            "a": compute_purchase_frequency_scores(
                aggregate_pair_purchases(summarize_purchases(market.log))
            )
        },
    )
    return metrics.auc(scored, ["seller_id"])


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC for predicting repeat buyers."""
    return diagnostics.compute_feature_auc(train_feature_table(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to reveal redundancy that chi-squared selection cannot detect."""
    return diagnostics.compute_correlations(train_feature_table(spark, data_dir))


def train_test_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test pairs."""
    return diagnostics.compute_feature_drift(train_test_feature_table(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature quantiles per label to show spread and outliers without sorting the feature table."""
    return diagnostics.compute_feature_quantiles(train_feature_table(spark, data_dir))
