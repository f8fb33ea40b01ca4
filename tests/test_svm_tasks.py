"""Tests that SVM training passes use the available cores regardless of input partitioning."""

import numpy as np

from secondsale.learning import svm
from secondsale.learning.cross_validation import cross_validate
from secondsale.session import MAX_ROWS_PER_TASK, choose_core_aligned_task_count
from tests.test_learning import make_training_set


def test_task_count_above_core_count_rounds_up_to_multiple_of_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    row_counts = [
        0,
        500,
        MAX_ROWS_PER_TASK,
        13 * MAX_ROWS_PER_TASK,
        24 * MAX_ROWS_PER_TASK,
    ]
    assert [
        choose_core_aligned_task_count(spark, n_rows, 100) for n_rows in row_counts
    ] == [1, 5, 12, 24, 24]


def test_each_pass_runs_one_task_per_core_without_changing_weights(spark, monkeypatch):
    rng = np.random.default_rng(0)
    features = rng.normal(0, 1, (600, 3))
    labels = (features.sum(axis=1) + rng.normal(0, 1, 600) > 1).astype(int).tolist()
    training_set = make_training_set(spark, features, labels, [0, 1, 2] * 200)
    learner = svm.KernelSvm(n_components=16)
    expected = cross_validate(training_set, learner, [0]).models[0].weights
    original_sum_statistics = svm.sum_statistics
    task_counts = set()

    def sum_statistics_spy(df, statistics, n_partitions) -> np.ndarray:
        task_counts.add(df.rdd.getNumPartitions())
        return original_sum_statistics(df, statistics, n_partitions)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    monkeypatch.setattr(svm, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(svm, "sum_statistics", sum_statistics_spy)
    np.testing.assert_allclose(
        cross_validate(training_set, learner, [0]).models[0].weights,
        expected,
        atol=1e-8,
    )
    assert task_counts == {3}
