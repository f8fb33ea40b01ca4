"""Model queries on the edge-case dataset, checked against their saved artifacts or a reference computation."""

import numpy as np
import pandas as pd
import pytest

from secondsale.features.sql import TRAIN_TEST_FEATURE_TABLE
from secondsale.learning import queries
from secondsale.learning.ensemble import Ensemble
from secondsale.learning.sql import (
    BEST_FEATURES,
    STANDARDIZED_FEATURES,
    STRATIFIED_FOLDS,
)
from secondsale.plans.training import OUT_OF_FOLD_SCORES
from secondsale.plans.workflow import MODELS, SCORES
from secondsale.reports.queries import (
    expected_returns_by_seller,
    top_prospects_per_seller,
)
from secondsale.schema import FEATURE_GROUPS, FEATURES, PAIR_KEY
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    fit_logistic,
    pairwise_auc,
    run_sql,
)

FOLD_KEYS = [*PAIR_KEY, "label", "fold"]


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.astype(object).where(pdf.notna(), None).itertuples(index=False))


@pytest.fixture(scope="module")
def scaled(odd_market) -> pd.DataFrame:
    """Return the standardized training rows and their fold assignments, computed by the reference SQL."""
    features = (
        query_to_pandas(odd_market, STANDARDIZED_FEATURES)
        .drop(columns="label")
        .drop_duplicates(PAIR_KEY)
    )
    return query_to_pandas(odd_market, STRATIFIED_FOLDS).merge(features, on=PAIR_KEY)


@pytest.fixture(scope="module")
def kept(odd_market) -> list[str]:
    return (
        query_to_pandas(odd_market, BEST_FEATURES).sort_values("slot").feature.tolist()
    )


def compute_held_out_log_odds(
    scaled: pd.DataFrame, feature_cols: list[str], fold: int
) -> pd.Series:
    train_pdf = scaled[scaled.fold != fold]
    weights = fit_logistic(
        train_pdf[feature_cols].to_numpy(), train_pdf.label.to_numpy(), 0.005
    )
    return (scaled.loc[scaled.fold == fold, feature_cols] * weights[:-1]).sum(
        axis=1
    ) + weights[-1]


def test_logistic_scores_match_converged_reference_model(
    spark, odd_market, scaled, kept
):
    log_odds = pd.concat(
        compute_held_out_log_odds(scaled, kept, fold) for fold in range(5)
    )
    expected = scaled[FOLD_KEYS].assign(score=1 / (1 + np.exp(-log_odds)))
    assert_rows(
        queries.logistic_cv_scores(spark, odd_market),
        to_tuples(expected),
        tolerance=1e-6,
    )


def test_ablation_matches_reference_fits(spark, odd_market, scaled):
    labels = scaled.label[scaled.fold == 0]
    expected = []
    for dropped_group, dropped_cols in {"none": [], **FEATURE_GROUPS}.items():
        feature_cols = [name for name in FEATURES if name not in dropped_cols]
        log_odds = compute_held_out_log_odds(scaled, feature_cols, 0)
        loss = float(np.mean(np.logaddexp(0, log_odds) - labels * log_odds))
        expected.append(
            (dropped_group, len(feature_cols), loss, pairwise_auc(log_odds, labels))
        )
    assert_rows(
        queries.feature_group_ablation(spark, odd_market), expected, tolerance=1e-6
    )


def test_svm_scores_match_out_of_fold_predictions_of_saved_models(
    spark, odd_market, folder, scaled, kept
):
    scores = queries.svm_cv_scores(spark, odd_market, folder.path)
    expected = []
    for fold, model in Ensemble.load(folder / MODELS).families[0].models.items():
        fold_pdf = scaled[scaled.fold == fold]
        angles = fold_pdf[kept].to_numpy() @ np.array(model.kernel_map.frequencies)
        margins = (
            np.hstack([np.cos(angles), np.sin(angles)]) @ model.weights[:-1] / 128**0.5
            + model.weights[-1]
        )
        log_odds = model.sigmoid.slope * margins + model.sigmoid.intercept
        expected += to_tuples(
            fold_pdf[FOLD_KEYS].assign(score=1 / (1 + np.exp(-log_odds)))
        )
    assert_rows(scores, expected)


def load_tree_nodes(folder, fold: int) -> dict[tuple[int, int], dict]:
    nodes = (folder / MODELS / f"forest/fold_{fold}/mllib").read_table("data").collect()
    return {(tree, node.id): node for tree, node in nodes}


def test_forest_scores_match_mean_leaf_predictions_of_saved_trees(
    spark, odd_market, folder, scaled, kept
):
    scores = queries.forest_cv_scores(spark, odd_market, folder.path)
    expected = []
    for fold, fold_pdf in scaled.groupby("fold"):
        nodes = load_tree_nodes(folder, fold)
        for keys, values in zip(
            to_tuples(fold_pdf[FOLD_KEYS]), fold_pdf[kept].to_numpy()
        ):
            leaves = [nodes[tree, 0] for tree in range(60)]
            for tree in range(60):
                while (node := leaves[tree]).leftChild >= 0:
                    goes_left = (
                        values[node.split.featureIndex]
                        <= node.split.leftCategoriesOrThreshold[0]
                    )
                    leaves[tree] = nodes[
                        tree, node.leftChild if goes_left else node.rightChild
                    ]
            expected.append(
                (*keys, float(np.mean([leaf.prediction for leaf in leaves])))
            )
    assert_rows(scores, expected)


def test_feature_importances_match_mean_normalized_gini_decrease(
    spark, odd_market, folder, kept
):
    def weighted_gini(node) -> float:
        return node.impurityStats[0] * 2 * node.prediction * (1 - node.prediction)

    importances = queries.forest_feature_importance(spark, odd_market, folder.path)
    expected = []
    for fold in range(5):
        nodes = load_tree_nodes(folder, fold)
        gains = np.zeros((60, len(kept)))
        for (tree, _), node in nodes.items():
            if node.leftChild >= 0:
                child_gini = weighted_gini(nodes[tree, node.leftChild]) + weighted_gini(
                    nodes[tree, node.rightChild]
                )
                gains[tree, node.split.featureIndex] += weighted_gini(node) - child_gini
        nonzero_gains = gains[gains.sum(axis=1) > 0]
        mean_gains = (nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)).mean(
            axis=0
        )
        ranks = (
            pd.Series(mean_gains)
            .rank(ascending=False, method="first")
            .astype(int)
            .tolist()
        )
        expected += [
            (fold, FEATURES.index(name), name, *rest)
            for name, *rest in zip(kept, mean_gains.tolist(), ranks)
        ]
    assert_rows(importances, expected)


def test_blend_preserves_duplicate_rows_without_fan_out(spark, odd_market):
    scores = queries.blend_cv_scores(spark, odd_market)
    assert_matches_sql(scores.select(*FOLD_KEYS), odd_market, STRATIFIED_FOLDS)
    pdf = scores.toPandas()
    assert (
        pdf.score.between(0, 1).all()
        and (pdf.score == (pdf.svm_score + pdf.forest_score) / 2).all()
    )


def assert_aucs_match_saved_scores(folder, aucs: pd.Series) -> None:
    scores = (
        (folder / MODELS)
        .read_table(OUT_OF_FOLD_SCORES)
        .toPandas()
        .rename(columns={"score": "blend_score"})
    )
    for (model, fold), auc in aucs.items():
        fold_pdf = scores[scores.fold == fold]
        assert auc == pytest.approx(
            pairwise_auc(fold_pdf[f"{model}_score"], fold_pdf.label)
        )


def test_training_report_counts_every_row(spark, odd_market, folder, scaled):
    report = (
        queries.train_ensemble(spark, odd_market, folder.path)
        .toPandas()
        .set_index(["model", "fold"])
    )
    assert_aucs_match_saved_scores(folder, report.auc)
    assert len(report) == 15 and (report.n_train + report.n_valid == len(scaled)).all()
    base_models = report.drop("blend", level="model")
    assert (
        base_models.tn + base_models.fp == base_models.n_train - base_models.n_train_pos
    ).all()
    assert (base_models.fn + base_models.tp == base_models.n_train_pos).all()


def test_resumed_training_reports_same_auc_for_reused_models(spark, odd_market, folder):
    report = (
        queries.resume_training(spark, odd_market, folder.path)
        .toPandas()
        .set_index(["model", "fold"])
    )
    assert_aucs_match_saved_scores(folder, report.auc)
    assert len(report) == 10 and sorted(report.index[~report.reused]) == [
        ("forest", fold) for fold in (2, 3, 4)
    ]
    assert report.auc_before_stop.equals(report.auc.where(report.reused))


def test_roc_curve_areas_match_auc(spark, odd_market, folder):
    curves = (
        queries.ensemble_roc_curves(spark, odd_market, folder.path)
        .toPandas()
        .sort_values("point_no")
    )
    areas = {
        key: np.trapezoid(curve.tpr, curve.fpr)
        for key, curve in curves.groupby(["model", "fold"])
    }
    assert len(areas) == 15
    assert_aucs_match_saved_scores(folder, pd.Series(areas))


def test_grid_search_evaluates_all_combinations_and_flags_best(
    spark, odd_market, scaled
):
    search = (
        queries.svm_parameter_search(spark, odd_market)
        .toPandas()
        .set_index("setting")
        .sort_index()
    )
    assert to_tuples(search[["cost", "gamma"]]) == [
        (cost, gamma) for cost in (1, 35) for gamma in (0.001, 0.005, 0.05)
    ]
    assert (search.n_valid == (scaled.fold == 0).sum()).all() and (
        search.n_train == (scaled.fold > 0).sum()
    ).all()
    assert search.index[search.is_best].tolist() == [search.auc.idxmax()]


def test_scoring_preserves_test_rows_and_scores_duplicate_pairs_identically(
    spark, odd_market
):
    predictions = queries.score_test_pairs(spark, odd_market)
    assert_matches_sql(
        predictions.select(*PAIR_KEY, "remark"), odd_market, "FROM test_pairs"
    )
    pdf = predictions.toPandas()
    assert pdf.svm_score.between(0, 1).all() and pdf.forest_score.between(0, 1).all()
    assert (pdf.score == (pdf.svm_score + pdf.forest_score) / 2).all() and (
        pdf.label == (pdf.score > 0.5)
    ).all()
    assert (pdf.groupby(PAIR_KEY).score.nunique() == 1).all()


def test_mean_test_score_is_close_to_repeat_buyer_rate(spark, medium_market):
    scores = queries.score_test_pairs(spark, medium_market).toPandas().score
    assert scores.mean() == pytest.approx(
        query_to_pandas(medium_market, "FROM train_pairs").label.mean(), abs=0.05
    )
