"""Tests for vectorized batch scoring of flattened forests against MLlib predictions."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from secondsale.learning import flat_forest
from secondsale.learning.cross_validation import cross_validate
from secondsale.learning.models import MllibModel, random_forest
from tests.building import settings
from tests.comparing import assert_rows, get_physical_plan
from tests.test_learning import make_training_set


@pytest.fixture(scope="module")
def forests(spark) -> list[MllibModel]:
    """Train two forests with leaves at varying depths and one forest of single-leaf trees."""
    rng = np.random.default_rng(0)
    points = rng.normal(0, 1, (600, 4))
    labels = (points.sum(axis=1) + rng.normal(0, 1, 600) > 1).astype(int).tolist()
    training = make_training_set(
        spark, points * [1, 1e-9, 1e12, 1], labels, [0, 1, 2] * 200
    )
    deep_forests = cross_validate(training, random_forest(min_leaf_rows=3), [0, 1])
    single_leaf_forests = cross_validate(
        training, random_forest(n_trees=3, max_depth=0), [2]
    )
    return [*deep_forests.models.values(), *single_leaf_forests.models.values()]


@pytest.fixture(scope="module")
def probes(spark, forests):
    """Build rows at and just above the split thresholds, plus rows of NaN and infinite values."""
    flattened = flat_forest.flatten(forests[0].fitted)
    rng = np.random.default_rng(1)
    thresholds = [
        flattened.threshold[
            (flattened.feature == index) & ~np.isnan(flattened.threshold)
        ]
        for index in range(4)
    ]
    boundary_points = np.column_stack(
        [rng.choice(feature_thresholds, 300) for feature_thresholds in thresholds]
    )
    points = np.vstack(
        [
            boundary_points,
            np.nextafter(boundary_points, np.inf),
            np.outer([np.nan, np.inf, -np.inf], np.ones(4)),
        ]
    )
    return spark.createDataFrame(
        enumerate(points.tolist()), "id long, features array<double>"
    ).coalesce(1)


def assert_scores_match_mllib(forests, df) -> str:
    """Assert that scores exactly match MLlib predictions and return the physical plan used for scoring."""
    scored_df, predictions = MllibModel.predict(forests, df, "_forest")
    vectors_df = df.withColumn("features", array_to_vector("features"))
    for forest, prediction in zip(forests, predictions):
        expected_df = forest.fitted.transform(vectors_df).select("id", "prediction")
        assert_rows(
            scored_df.select("id", prediction.score.alias("prediction")),
            expected_df,
            tolerance=0,
        )
    return get_physical_plan(scored_df)


def test_batch_scoring_matches_mllib_exactly(spark, forests, probes):
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(
                flat_forest.ROWS_PER_SLICE + 1
            )
        },
    ):
        assert "ArrowEvalPython" in assert_scores_match_mllib(forests, probes)


def test_large_forests_fall_back_to_mllib(forests, probes, monkeypatch):
    monkeypatch.setattr(flat_forest, "MAX_NODES", 100)
    assert "ArrowEvalPython" not in assert_scores_match_mllib(
        [MllibModel(forest.fitted) for forest in forests], probes
    )
