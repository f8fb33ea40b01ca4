"""Tests for preprocessing and classifiers, using reference computations or held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from secondsale.learning import experiments, newton
from secondsale.learning.cross_validation import ModelShelf, cross_validate
from secondsale.learning.folds import assign_folds
from secondsale.learning.kernel import KernelMap
from secondsale.learning.models import MllibLearner, logistic_regression, random_forest
from secondsale.learning.preprocessing import Preprocessor, TrainingSet
from secondsale.learning.queries import approx_kernel_map
from secondsale.learning.scaling import Scaler
from secondsale.learning.selection import Selector, compute_chi2_scores
from secondsale.learning.svm import KernelSvm
from secondsale.schema import PAIR_KEY, TRAIN_PAIR_SCHEMA
from secondsale.sources.literal import literal_table
from tests.comparing import assert_rows, pairwise_auc

FEATURE_NAMES = ["rising", "constant", "empty", "twin"]


@pytest.fixture
def four_features(spark):
    rows = [
        (label, value, 0.1, None, value)
        for label, value in zip([0, 0, 1, 1], [1, 1, 4, 6])
    ]
    return literal_table(
        spark, rows, "label int, rising long, constant double, empty int, twin long"
    )


def make_training_set(spark, points: np.ndarray, labels, folds) -> TrainingSet:
    feature_names = tuple(f"x{index}" for index in range(points.shape[1]))
    rows = [
        (user, 1, 2 * user // len(points), *row)
        for user, row in enumerate(zip(labels, folds, points.tolist()))
    ]
    schema = "user_id long, seller_id long, part int, label int, fold int, features array<double>"
    df = literal_table(spark, rows, schema)
    return TrainingSet(
        Preprocessor(Selector(feature_names), Scaler({}, {})), df.coalesce(2), n_parts=2
    )


@pytest.fixture(scope="module")
def rings(spark) -> TrainingSet:
    """Build a training set that is not linearly separable: a disc of positives inside a ring of negatives."""
    rng = np.random.default_rng(0)
    points = rng.normal(0, 1, (600, 2))
    labels = np.hypot(*points.T) + rng.normal(0, 0.15, 600) < 1
    return make_training_set(
        spark, points, labels.astype(int).tolist(), [index % 5 for index in range(600)]
    )


def test_chi2_sums_feature_values_and_breaks_ties_by_highest_index(four_features):
    scores_df = compute_chi2_scores(four_features, FEATURE_NAMES)
    assert_rows(
        scores_df,
        [
            (0, "rising", 2.0, 10.0, 16 / 3, 2),
            (1, "constant", 0.2, 0.2, 0.0, 3),
            (2, "empty", 0.0, 0.0, None, 4),
            (3, "twin", 2.0, 10.0, 16 / 3, 1),
        ],
    )
    assert Selector.from_scores(scores_df, 1).kept == ("twin",)
    assert Selector.from_scores(scores_df, 3).kept == ("rising", "constant", "twin")


def test_chi2_handles_single_class_and_empty_input(four_features):
    assert_rows(
        compute_chi2_scores(four_features.where("label = 1"), FEATURE_NAMES).select(
            "chi2"
        ),
        [(0.0,), (0.0,), (None,), (0.0,)],
    )
    assert_rows(
        compute_chi2_scores(four_features.where("false"), FEATURE_NAMES).select(
            "sum_label_0", "chi2"
        ),
        [(0.0, None)] * 4,
    )


def test_reloaded_scaler_uses_population_stddev_and_zeroes_constant_features(
    four_features, folder
):
    Scaler.fit(four_features, FEATURE_NAMES).save(folder)
    scaled_df = Scaler.load(folder).transform(four_features)
    assert_rows(
        scaled_df.select("rising"),
        [((value - 3) / 4.5**0.5,) for value in (1, 1, 4, 6)],
    )
    assert scaled_df.select("constant", "empty").distinct().collect() == [(0.0, 0.0)]


def test_stratified_split_assigns_remainder_to_first_folds(spark):
    pairs = literal_table(
        spark,
        [(user, 1, 0) for user in (6, 2, 4, 2, 1, 5, 7)] + [(3, 1, 1)],
        TRAIN_PAIR_SCHEMA,
    )
    expected = [*zip([1, 2, 2, 4, 5, 6, 7], [0, 0, 1, 1, 2, 3, 4]), (3, 0)]
    assert_rows(assign_folds(pairs).select("user_id", "fold"), expected)


def test_kernel_map_approximates_rbf_kernel_and_can_be_reloaded(
    spark, odd_market, folder
):
    comparison = approx_kernel_map(spark, odd_market, folder.path).toPandas()
    stored = (
        folder.read_table("mapped_pairs")
        .toPandas()
        .sort_values(["seller_id", "user_id"])
    )
    points = np.stack(stored.features)
    vectors = np.stack(stored.mapped).astype(float)
    same_seller = stored.seller_id.to_numpy()[1:] == stored.seller_id.to_numpy()[:-1]
    kernel = np.exp(-0.005 * ((points[1:] - points[:-1]) ** 2).sum(axis=1))
    dot_products = (vectors[1:] * vectors[:-1]).sum(axis=1)
    expected = stored[PAIR_KEY][:-1].assign(
        next_user_id=stored.user_id.to_numpy()[1:], kernel=kernel, dots=dot_products
    )[same_seller]
    assert_rows(
        comparison.itertuples(index=False),
        expected.itertuples(index=False),
        tolerance=1e-7,
    )

    error = (comparison.exact_kernel - comparison.approx_kernel).abs()
    assert error.mean() < 0.03 and error.quantile(0.95) < 0.1
    recomputed_vectors = KernelMap.load(folder / "preprocessing").mapper()(
        pa.array(points.tolist())
    )
    np.testing.assert_allclose(recomputed_vectors, vectors, atol=1e-7)


def test_kernel_svm_separates_rings_where_linear_model_fails(rings):
    def compute_held_out_auc(learner) -> float:
        models = cross_validate(rings, learner, [0])
        scored = models.with_mean_score(rings.rows.where("fold = 0")).toPandas()
        return pairwise_auc(scored[models.score_column], scored.label)

    assert compute_held_out_auc(KernelSvm(gamma=0.5)) > 0.95
    assert compute_held_out_auc(logistic_regression()) < 0.65


def solve_svm_dual_objective(
    mapped: np.ndarray, signs: np.ndarray, cost: float
) -> float:
    """Return the SVM dual objective, a lower bound on the primal, using sequential minimal optimization (SMO)."""
    kernel = mapped @ mapped.T
    dual_coefs = np.zeros(len(signs))
    residual = signs.astype(float)
    lower_bounds = np.minimum(0, cost * signs)
    upper_bounds = np.maximum(0, cost * signs)
    while True:
        i = np.where(dual_coefs < upper_bounds - 1e-12, residual, -np.inf).argmax()
        j = np.where(dual_coefs > lower_bounds + 1e-12, residual, np.inf).argmin()
        if residual[i] - residual[j] < 1e-3:
            return signs @ dual_coefs - dual_coefs @ kernel @ dual_coefs / 2
        curvature = kernel[i, i] + kernel[j, j] - 2 * kernel[i, j]
        step = min(
            (residual[i] - residual[j]) / curvature,
            upper_bounds[i] - dual_coefs[i],
            dual_coefs[j] - lower_bounds[j],
        )
        dual_coefs[[i, j]] += step, -step
        residual -= step * (kernel[i] - kernel[j])


@pytest.mark.parametrize("gamma", [0.005, 0.5])
def test_svm_minimizes_standard_hinge_objective_on_training_folds(rings, gamma):
    svm = KernelSvm(gamma=gamma)
    model = cross_validate(rings, svm, [3, 1]).models[1]
    train_table = rings.rows.where("fold != 1").toArrow().combine_chunks()
    mapped = model.kernel_map.mapper()(train_table["features"].chunk(0))
    signs = 2 * train_table["label"].to_numpy() - 1
    *weights, bias = model.weights
    objective = (
        np.dot(weights, weights) / 2
        + svm.cost * np.maximum(1 - signs * (mapped @ weights + bias), 0).sum()
    )
    assert 1 <= objective / solve_svm_dual_objective(mapped, signs, svm.cost) < 1.01


def test_svm_converges_in_few_passes_on_large_datasets(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.lognormal(0, 1, (3000, 12))
    labels = np.log(points[:, :3]).sum(axis=1) + rng.normal(0, 1.5, 3000) > 2.5
    training = make_training_set(
        spark, points / points.std(axis=0), labels.astype(int).tolist(), [1] * 3000
    )
    (batch,), pass_statistics = (
        training.rows.toArrow().combine_chunks().to_batches(),
        [],
    )

    def sum_replicated_statistics(rows, statistics, n_partitions) -> np.ndarray:
        pass_statistics.append(statistics(batch) * 1000)
        return pass_statistics[-1]

    monkeypatch.setattr(
        "secondsale.learning.svm.sum_statistics", sum_replicated_statistics
    )
    cross_validate(training, KernelSvm(), [0])
    assert len(pass_statistics) <= 35


def test_fast_kernel_mapper_matches_default_mapper():
    kernel_map = KernelMap.draw(3, seed=1, gamma=0.5)
    points = pa.array(np.random.default_rng(0).normal(0, 30, (500, 3)).tolist()).slice(
        7
    )
    np.testing.assert_allclose(
        kernel_map.mapper(same_digits=False)(points),
        kernel_map.mapper()(points),
        atol=1e-13,
    )


def test_unconverged_fit_raises_and_does_not_save_model(rings, folder, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    model_store = ModelShelf(folder, "run")
    svm = KernelSvm(gamma=0.5)
    with pytest.raises(newton.ConvergenceError):
        cross_validate(rings, svm, [0], model_store)
    assert not model_store.holds(svm, 0)


def test_deeper_forests_have_more_leaves_and_higher_training_auc(rings):
    results = (
        experiments.search_forest_depths(rings, [30, 1, 4])
        .toPandas()
        .sort_values("max_depth")
    )
    assert results.n_leaves.iloc[0] == 120 and results.n_leaves.is_monotonic_increasing
    assert (
        results.deepest.tolist()[:2] == [1, 4]
        and results.train_auc.is_monotonic_increasing
    )
    assert results.train_auc.iloc[-1] > results.auc.max() > 0.95
    assert results.auc[results.is_best].tolist() == [results.auc.max()] and set(
        results.n_train + results.n_valid
    ) == {600}


def test_forest_matches_gini_classifier_without_merging_leaves(rings):
    forest = random_forest(n_trees=1, max_depth=4)
    classifier_params = {
        param.name: value for param, value in forest.estimator.extractParamMap().items()
    } | {"impurity": "gini"}
    scored_df = rings.rows
    for learner in (
        forest,
        MllibLearner("merged", RandomForestClassifier(**classifier_params)),
    ):
        scored_df = cross_validate(rings, learner, [0]).with_mean_score(scored_df)
    scores = scored_df.toPandas()
    assert ((scores.forest_score > 0.5) == (scores.merged_score > 0.5)).all()
    assert scores.forest_score.nunique() > scores.merged_score.nunique()


def test_any_mllib_classifier_can_be_cross_validated_saved_and_loaded(rings, folder):
    model_store = ModelShelf(folder, "run")
    gbt_learner = MllibLearner("boosting", GBTClassifier(maxIter=2, maxDepth=4))
    held_out_df = rings.rows.where("fold = 2")
    scores = (
        cross_validate(rings, gbt_learner, [2], model_store)
        .with_mean_score(held_out_df)
        .toPandas()
    )
    reloaded_scores = (
        model_store.load("boosting", [2]).with_mean_score(held_out_df).toPandas()
    )
    assert pairwise_auc(scores.boosting_score, scores.label) > 0.85
    assert scores.boosting_score.tolist() == reloaded_scores.boosting_score.tolist()


@pytest.mark.parametrize(
    "make_learner", [KernelSvm, random_forest, logistic_regression]
)
def test_model_trained_on_single_class_predicts_that_class(spark, make_learner):
    training = make_training_set(
        spark, np.array([[0.0], [1.0], [2.0]]), [0, 1, 1], [0, 1, 2]
    )
    models = cross_validate(training, make_learner(), [0, 1, 2])
    scores = dict(
        models.with_out_of_fold_score(training.rows)
        .select("fold", models.score_column)
        .collect()
    )
    assert scores[0] == 1.0 and all(0 <= score <= 1 for score in scores.values())


def test_empty_training_set_gives_null_score_only_for_logistic_regression(spark):
    training = make_training_set(spark, np.array([[0.0]]), [1], [0])
    for learner, expected in (
        (KernelSvm(), 0.5),
        (random_forest(), 0.5),
        (logistic_regression(), None),
    ):
        models = cross_validate(training, learner)
        assert (
            models.with_out_of_fold_score(training.rows).first()[models.score_column]
            == expected
        )


def test_experiments_return_null_auc_when_a_class_is_missing(spark):
    training = make_training_set(
        spark, np.array([[0.0, 1.0], [1.0, 0.0]]), [0, 0], [0, 1]
    )
    ablation_df = experiments.ablate_feature_groups(training, {"first": ["x0"]})
    assert_rows(ablation_df, [("none", 2, None, None), ("first", 1, None, None)])
    search_df = experiments.search_svm_settings(training)
    assert_rows(
        search_df.select("setting", "auc", "is_best"),
        [(setting, None, setting == 1) for setting in range(1, 7)],
    )


def test_svm_grid_search_numbers_settings_and_selects_best_gamma(rings):
    search_df = experiments.search_svm_settings(rings, costs=[1], gammas=[0.5, 1e-9])
    assert_rows(
        search_df.drop("auc"),
        [(1, 1.0, 1e-9, 480, 120, False), (2, 1.0, 0.5, 480, 120, True)],
    )
