"""Tests for metrics, calibration and approximate aggregates against reference computations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from secondsale.evaluation import diagnostics, metrics
from secondsale.evaluation import queries as evaluation
from secondsale.evaluation.sql import BLEND_AUC_BY_FOLD, SCORED_FOLDS
from secondsale.learning.calibration import calibrate_out_of_fold
from secondsale.reports import queries as reports
from secondsale.reports.audience import CategoryReach, seller_audience
from secondsale.reports.sql import EXACT_CATEGORY_REACH, EXACT_SELLER_AUDIENCE
from secondsale.schema import BATCH_SCHEMA, FEATURES, LOG_SCHEMA
from secondsale.sources.literal import literal_table
from tests.building import make_action
from tests.comparing import assert_rows, fit_logistic, pairwise_auc, run_sql

SCORES_SCHEMA = "fold int, score double, label int"
RAW_SCORES_SCHEMA = "fold int, raw_score double, label int, copies long"
WORKED_EXAMPLE = [
    (0, 0.9, 1),
    (0, 0.8, 0),
    (0, 0.8, 1),
    (0, 0.5, 1),
    (0, 0.3, 0),
    (0, 0.1, 0),
]
ONLY_NEGATIVES = [(1, 0.4, 0), (1, 0.2, 0)]


@pytest.fixture
def scores(spark):
    return literal_table(spark, WORKED_EXAMPLE + ONLY_NEGATIVES, SCORES_SCHEMA)


def test_roc_curve_starts_at_origin_and_has_null_rate_for_missing_class(scores):
    assert_rows(
        metrics.compute_roc_curve(scores, ["fold"]),
        [
            (0, 0, None, 0.0, 0.0),
            (0, 1, 0.9, 0.0, 1 / 3),
            (0, 2, 0.8, 1 / 3, 2 / 3),
            (0, 3, 0.5, 1 / 3, 1.0),
            (0, 4, 0.3, 2 / 3, 1.0),
            (0, 5, 0.1, 1.0, 1.0),
            (1, 0, None, 0.0, None),
            (1, 1, 0.4, 0.5, None),
            (1, 2, 0.2, 1.0, None),
        ],
    )


def test_auc_gives_half_credit_for_ties(scores):
    assert_rows(metrics.auc(scores, ["fold"]), [(0, 3, 3, 5 / 6), (1, 0, 2, None)])


def test_threshold_sweep_selects_one_best_threshold_per_group(scores):
    best_df = metrics.sweep_thresholds(scores, ["fold"]).where("is_best")
    assert_rows(
        best_df.select("fold", "threshold", "recall", "f1"),
        [(0, 0.5, 1.0, 6 / 7), (1, 0.4, None, 0.0)],
    )


def test_lift_deciles_handle_small_groups_without_positives(scores):
    deciles_df = metrics.compute_lift_deciles(scores.where("fold = 1"), ["fold"], [])
    assert_rows(
        deciles_df, [(1, 1, 1, 0, 0.4, None, None), (1, 2, 1, 0, 0.2, None, None)]
    )


def test_approximate_auc_is_accurate_for_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(12_000) < 0.1).astype(int)
    signal = rng.normal(labels, 1)
    variants = [
        0.5 + 1e-9 * signal,
        np.round(signal),
        np.where(signal < 1, 0, np.exp(9 * signal)),
    ]
    rows = [
        (fold, *row)
        for fold, values in enumerate(variants)
        for row in zip(values.tolist(), labels.tolist())
    ]
    estimates_df = metrics.approximate_auc(
        literal_table(spark, [*rows, (3, 0.5, 1)], SCORES_SCHEMA).repartition(6),
        ["fold"],
    )
    class_counts = int(labels.sum()), int((1 - labels).sum())
    exact = [
        (fold, *class_counts, pairwise_auc(values, labels))
        for fold, values in enumerate(variants)
    ]
    assert_rows(estimates_df, [*exact, (3, 1, 0, None)], tolerance=0.0015)


def test_approximate_auc_handles_small_and_very_large_row_weights(spark):
    rows = [
        (0, 1, 0.9, 50_000),
        (0, 1, 0.5, 150_000),
        (0, 0, 0.5, 3 * 10**12),
        (0, 0, 0.1, 10**12),
        (0, 0, 0.2, 1),
    ]
    weighted_df = literal_table(
        spark, rows, "fold int, label int, score double, copies long"
    )
    assert_rows(
        metrics.approximate_auc(weighted_df, ["fold"]),
        [(0, 200_000, 4 * 10**12 + 1, 1 - 3 / 4 * 3 / 4 / 2)],
    )


def test_approximate_auc_by_fold_is_close_to_exact_auc(spark, odd_market):
    _, exact = run_sql(
        odd_market, f"SELECT fold, n_rows, auc FROM ({BLEND_AUC_BY_FOLD})"
    )
    estimates_df = evaluation.approx_auc_by_fold(spark, odd_market)
    assert_rows(
        estimates_df.select("fold", col("n_pos") + col("n_neg"), "approx_auc"),
        exact,
        tolerance=0.0015,
    )


def test_out_of_fold_calibration_matches_reference_platt_scaling(spark, odd_market):
    _, rows = run_sql(
        odd_market, f"SELECT user_id, seller_id, label, fold, score FROM {SCORED_FOLDS}"
    )
    labels, folds, raw_scores = (
        np.array([row[index] for row in rows]) for index in (2, 3, 4)
    )
    probabilities = np.zeros(len(rows))
    for held_out in (folds == fold for fold in range(5)):
        n_pos = labels[~held_out].sum()
        n_neg = (1 - labels[~held_out]).sum()
        slope, intercept = fit_logistic(
            raw_scores[~held_out],
            np.where(labels[~held_out], (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)),
            0,
        )
        probabilities[held_out] = 1 / (
            1 + np.exp(-slope * raw_scores[held_out] - intercept)
        )
    expected = [(*row, value) for row, value in zip(rows, probabilities.tolist())]
    assert_rows(
        evaluation.calibrate_scores(spark, odd_market), expected, tolerance=1e-8
    )


@pytest.mark.parametrize(
    "others, expected",
    [
        pytest.param([], None, id="no other rows"),
        pytest.param(
            [(1, 0.1, 1, 1), (2, 0.1, 0, 3)],
            (2 / 3 + 3 / 5) / 4,
            id="equal scores give a flat sigmoid",
        ),
        pytest.param([(1, 0.1, 0, 3), (2, 0.9, 0, 5)], 1 / 10, id="one label"),
        pytest.param(
            [(1, 0.7, 1, 10**9), (2, 0.7 - 1e-7, 0, 8)],
            1 - 1e-9,
            id="separable and close together",
        ),
    ],
)
def test_calibration_handles_edge_cases(spark, others, expected):
    calibrated_df = calibrate_out_of_fold(
        literal_table(spark, [(0, 0.7, 1, 1), *others], RAW_SCORES_SCHEMA)
    )
    assert_rows(calibrated_df.where("fold = 0").select("probability"), [(expected,)])


@pytest.mark.parametrize("profiles_known", [True, False])
def test_feature_quantiles_are_within_rank_error_bound(
    spark, medium_market, medium_features, profiles_known
):
    if profiles_known:
        features_df = medium_features
        quantiles = evaluation.approx_feature_quantiles(spark, medium_market).collect()
    else:
        features_df = medium_features.withColumn("user_gender", lit(None).cast("int"))
        quantiles = diagnostics.compute_feature_quantiles(features_df).collect()
    values = features_df.toPandas()
    assert len(quantiles) == len(FEATURES) * 2 * 5
    for row in quantiles:
        sorted_values = (
            values.loc[values.label == row.label, row.feature]
            .dropna()
            .astype(float)
            .sort_values()
            .to_numpy()
        )
        assert row.n_values == len(sorted_values) and FEATURES[row.slot] == row.feature
        if not len(sorted_values):
            assert row.approx_value is None
            continue
        ranks = np.flatnonzero(sorted_values == row.approx_value) + 1
        assert (
            np.abs(ranks - len(sorted_values) * row.pct / 100).min()
            <= 0.001 * len(sorted_values) + 1
        )


@pytest.mark.parametrize(
    "query, sql",
    [
        (reports.approx_seller_audience, EXACT_SELLER_AUDIENCE),
        (reports.approx_category_reach, EXACT_CATEGORY_REACH),
    ],
    ids=["sellers", "categories"],
)
def test_estimated_audiences_are_close_to_exact_counts(
    spark, medium_market, query, sql
):
    exact = {row[:-2]: row[-2:] for row in run_sql(medium_market, sql)[1]}
    estimated = {row[:-2]: row[-2:] for row in query(spark, medium_market).collect()}
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.03)


def test_seller_audience_approximates_large_counts_and_returns_zero_when_empty(spark):
    log = spark.range(400_000).select(
        (col("id") % 200_000).alias("user_id"), lit(1).alias("seller_id")
    )
    row = seller_audience(log.withColumn("action_type", lit(0))).first()
    assert row == (1, 0, pytest.approx(200_000, rel=0.03), 0)


def test_category_reach_deduplicates_users_and_replayed_batches(spark, folder):
    reach = CategoryReach(folder)
    for _ in range(2):
        reach.add_log(
            literal_table(
                spark,
                [
                    make_action(1, 1, 501),
                    make_action(1, 2, 601),
                    make_action(2, 1, 701),
                ],
                LOG_SCHEMA,
            )
        )
        reach.add_batches(
            literal_table(spark, [(1, *make_action(1, 1, 531))], BATCH_SCHEMA)
        )
    assert_rows(
        reach.estimates(),
        [(1, "5", 2, 1, 1), (1, "6", 1, 1, 1), (1, "7", 1, 1, 1), (1, "all", 4, 2, 2)],
    )
    assert_rows(reach.estimates_between(5, 6), [(1, "5-6", 3, 1, 2)])
