"""Feature diagnostics: predictive power, correlation, drift and distribution."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    rint,
    try_divide,
    when,
)

from secondsale.evaluation.metrics import (
    SKETCH_ACCURACY,
    area_under_curve,
    compute_operating_points,
)
from secondsale.features.stages import TEST, TRAIN
from secondsale.functions.vectors import feature_name
from secondsale.learning.scaling import Scaler
from secondsale.operators.ordered import with_running_totals
from secondsale.schema import FEATURES
from secondsale.sources.literal import literal_table

PERCENTILES = (1, 25, 50, 75, 99)

# Round before ranking so that means differing only by floating-point summation order are tied.
RANKING_DECIMALS = 12


def _explode_features(features: DataFrame, keep_col: str) -> DataFrame:
    """Explode to one row per input row and feature, with ``slot``, a nullable ``value`` and a ranking ``score``."""
    values = expr(f"array({', '.join(f'double({name})' for name in FEATURES)})")
    value = col("value")
    score = (
        when(value.isNull(), 0.0)
        .when(value == rint(value), value)
        .otherwise(F.round(value, RANKING_DECIMALS))
    )
    return features.select(
        keep_col, posexplode(values).alias("slot", "value")
    ).withColumn("score", score)


def _join_feature_names(stats: DataFrame) -> DataFrame:
    """Join feature names on ``slot``, returning every feature even if the input is empty."""
    feature_names = literal_table(
        stats.sparkSession, enumerate(FEATURES), "slot int, feature string"
    )
    return feature_names.join(stats, "slot", "left")


def compute_feature_auc(features: DataFrame) -> DataFrame:
    """Compute each feature's null count and univariate AUC, scoring nulls as 0."""
    histogram = (
        _explode_features(features, "label")
        .groupBy("slot", "score")
        .agg(
            count_if(col("label") == 1).alias("n_pos"),
            count_if(col("label") == 0).alias("n_neg"),
            count_if(col("value").isNull()).alias("n_null"),
        )
    )
    points = compute_operating_points(histogram, ["slot"])
    stats = points.groupBy("slot").agg(
        F.sum("n_null").alias("n_null"), area_under_curve().alias("auc")
    )
    return _join_feature_names(stats).fillna(0, ["n_null"])


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compute each feature's train and test means and the exact Kolmogorov-Smirnov distance between the splits."""
    splits = (TRAIN, TEST)
    in_split = {name: col("pair_set") == name for name in splits}
    histogram = (
        _explode_features(features, "pair_set")
        .fillna(0.0, ["value"])
        .groupBy("slot", "score")
        .agg(
            *[count_if(in_split[name]).alias(name) for name in splits],
            *[
                F.sum(when(in_split[name], col("value"))).alias(f"{name}_sum")
                for name in splits
            ],
        )
    )
    train_cdf, test_cdf = (
        try_divide(f"running_{name}", f"total_{name}") for name in splits
    )
    stats = (
        with_running_totals(histogram, ["slot"], ["score"], splits)
        .groupBy("slot")
        .agg(
            *[
                try_divide(F.sum(f"{name}_sum"), F.sum(name)).alias(f"{name}_mean")
                for name in splits
            ],
            F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"),
        )
    )
    return _join_feature_names(stats)


def compute_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations, treating missing values as 0. Constant features yield null."""
    matrix = np.full((len(FEATURES), len(FEATURES)), np.nan)
    if features.count() > 1:
        # Scale first: MLlib treats variance below 1e-12 as zero, which affects share features in large categories.
        scaled = array_to_vector(array(*map(Scaler.fit(features).scaled, FEATURES)))
        matrix = (
            Correlation.corr(features.select(scaled.alias("scaled")), "scaled")
            .first()[0]
            .toArray()
        )
    rows = [
        (
            i,
            j,
            FEATURES[i],
            FEATURES[j],
            None if np.isnan(matrix[i, j]) else float(np.clip(matrix[i, j], -1, 1)),
        )
        for i, j in itertools.combinations(range(len(FEATURES)), 2)
    ]
    return literal_table(
        features.sparkSession,
        rows,
        "slot_a int, slot_b int, feature_a string, feature_b string, correlation double",
    )


def compute_feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate the percentiles of each feature's non-null values per label, with at most 0.01% rank error."""
    probs = [percentile / 100 for percentile in percentiles]
    return (
        _explode_features(features, "label")
        .groupBy("slot", "label")
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", probs, SKETCH_ACCURACY).alias("values"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .select(
            "slot",
            feature_name(),
            "label",
            "pct",
            "n_values",
            get("values", "index").alias("approx_value"),
        )
    )
