"""Tests for node ID caching during random forest training."""

import numpy as np

from secondsale.learning import models
from secondsale.learning.cross_validation import ModelShelf, cross_validate
from tests.comparing import assert_rows
from tests.test_learning import make_training_set


def test_node_id_cache_is_enabled_only_within_row_limit_and_preserves_scores(
    spark, folder, monkeypatch
):
    points = np.random.default_rng(0).normal(0, 1, (600, 4))
    labels = (points.sum(axis=1) > 1).astype(int).tolist()
    training = make_training_set(spark, points, labels, [0, 1, 2] * 200)
    model_store = ModelShelf(folder, "run")
    cached = cross_validate(training, models.random_forest(), [0], model_store)
    monkeypatch.setattr(models, "ROWS_PER_CORE_WITH_NODES", 0)
    uncached = cross_validate(training, models.random_forest(), [0])

    assert (
        cached.models[0].fitted.getCacheNodeIds()
        and not uncached.models[0].fitted.getCacheNodeIds()
    )
    scores = [
        forest.with_mean_score(training.rows).select("user_id", "forest_score")
        for forest in (cached, uncached)
    ]
    assert_rows(*scores, tolerance=0)
    assert model_store.holds(models.random_forest(), 0)
