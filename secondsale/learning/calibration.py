"""Platt scaling: calibrate raw scores into probabilities with a fitted sigmoid.

See Platt, "Probabilistic Outputs for Support Vector Machines", 1999.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, when

from secondsale.functions.scores import cross_entropy, sigmoid
from secondsale.learning.folds import expand_to_training_folds, select_out_of_fold_score
from secondsale.learning.newton import TaylorExpansion, minimize

TOLERANCE = 1e-9


class Sigmoid(NamedTuple):
    slope: float
    intercept: float

    def probability(self, raw_score: Column) -> Column:
        return sigmoid(raw_score * self.slope + self.intercept)


def fit_sigmoids(df: DataFrame) -> dict[int, Sigmoid]:
    """Fit one sigmoid per ``fold`` on ``raw_score`` and ``label``, weighted by ``copies``.

    Targets are smoothed from 1 and 0 to (P + 1) / (P + 2) and 1 / (N + 2), which keeps the slope
    finite on separable scores. Constant scores get slope 0. Each pass over the data covers all folds.
    """
    weight = col("copies")
    raw_score = col("raw_score")
    fold_stats_df = df.groupBy("fold").agg(
        F.sum(weight * col("label")),
        F.sum(weight * (1 - col("label"))),
        F.min(raw_score),
        F.max(raw_score),
    )
    fold_stats = np.array(sorted(fold_stats_df.collect()), float)
    if not len(fold_stats):
        return {}
    folds = fold_stats[:, 0].astype(int).tolist()
    n_pos, n_neg, min_score, max_score = fold_stats[:, 1:].T
    score_range = np.where(max_score > min_score, max_score - min_score, 1.0)

    def lookup_by_fold(values: np.ndarray) -> Column:
        return map_from_arrays(lit(folds), lit(values.tolist()))[col("fold")]

    # Min-max scale the scores to [0, 1] so that conditioning does not depend on their original scale.
    scaled_df = df.select(
        "fold",
        "copies",
        ((raw_score - lookup_by_fold(min_score)) / lookup_by_fold(score_range)).alias(
            "x"
        ),
        when(col("label") == 1, lookup_by_fold((n_pos + 1) / (n_pos + 2)))
        .otherwise(lookup_by_fold(1 / (n_neg + 2)))
        .alias("target"),
    )
    x = col("x")
    target = col("target")
    log_odds = col("log_odds")
    error = sigmoid(log_odds) - target
    curvature = sigmoid(log_odds) * sigmoid(-log_odds)
    terms = [
        cross_entropy(log_odds, target),
        error * x,
        error,
        curvature * x * x,
        curvature * x,
        curvature,
    ]
    agg_exprs = [F.sum(weight * term) for term in terms]

    def evaluate_objective(
        parameters: np.ndarray, converged: np.ndarray
    ) -> TaylorExpansion:
        scored_df = scaled_df.withColumn(
            "log_odds",
            lookup_by_fold(parameters[:, 0]) * x + lookup_by_fold(parameters[:, 1]),
        )
        sums = np.array(sorted(scored_df.groupBy("fold").agg(*agg_exprs).collect()))
        # A small ridge keeps the Hessian invertible for constant scores. It only affects the Newton steps.
        return TaylorExpansion(
            sums[:, 1], sums[:, 2:4], sums[:, [[4, 5], [5, 6]]] + 1e-12 * np.eye(2)
        )

    initial_params = np.column_stack(
        [np.zeros(len(folds)), np.log((n_pos + 1) / (n_neg + 1))]
    )
    slope, intercept = minimize(evaluate_objective, initial_params, TOLERANCE).T
    fitted_params = np.column_stack(
        [slope / score_range, intercept - slope * min_score / score_range]
    )
    return {
        fold: Sigmoid(*params) for fold, params in zip(folds, fitted_params.tolist())
    }


def calibrate_out_of_fold(df: DataFrame) -> DataFrame:
    """Add a ``probability`` column from a sigmoid fitted on the other folds, or null if they are empty."""
    sigmoids = fit_sigmoids(expand_to_training_folds(df))
    probabilities = {
        fold: calibrator.probability(col("raw_score"))
        for fold, calibrator in sigmoids.items()
    }
    return df.withColumn("probability", select_out_of_fold_score(probabilities))
