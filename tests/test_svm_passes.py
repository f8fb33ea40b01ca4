"""Tests that SVM training passes skip redundant computation without changing the weights."""

import numpy as np
import pyarrow as pa

from secondsale.learning import svm
from secondsale.learning.kernel import KernelMap

FOLDS = [0, 1, 2]
KERNEL_MAP = KernelMap.draw(4, seed=1, gamma=0.5, n_components=32)


def make_labelled_batch(rows_per_fold: int) -> pa.RecordBatch:
    rng = np.random.default_rng(0)
    folds = np.repeat(FOLDS, rows_per_fold)
    features = rng.normal(0, 1, (len(folds), 4))
    labels = features.sum(axis=1) + rng.normal(0, 1, len(folds)) * folds > 1
    return pa.record_batch(
        {"fold": folds, "label": labels.astype(int), "features": features.tolist()}
    )


def test_converged_folds_skip_hessians_without_changing_weights(spark, monkeypatch):
    batch = make_labelled_batch(300)
    original_statistics = svm._hinge_statistics

    def solve() -> tuple[list, int]:
        hessian_computed = []

        def fake_sum_statistics(df, statistics, n_partitions) -> np.ndarray:
            sums = statistics(batch)
            hessian_computed.extend(sums.reshape(len(FOLDS), -1)[:, -1] > 0)
            return sums

        monkeypatch.setattr(svm, "sum_statistics", fake_sum_statistics)
        weights = svm.KernelSvm()._solve(
            svm._Objective(spark.range(1), KERNEL_MAP, FOLDS, 35.0)
        )
        return weights.tolist(), hessian_computed.count(False)

    weights, n_skipped = solve()
    assert n_skipped > 0
    monkeypatch.setattr(
        svm,
        "_hinge_statistics",
        lambda *args: original_statistics(*args[:3], [False] * len(FOLDS)),
    )
    assert solve() == (weights, 0)


def test_folds_with_equal_weights_process_shared_rows_once(monkeypatch):
    batch = make_labelled_batch(svm.ROWS_PER_SLICE)
    initial_path = (np.zeros((1, KERNEL_MAP.n_components + 1)), np.array([2.0]))
    per_fold_stats = [
        svm._hinge_statistics(KERNEL_MAP, [fold], [initial_path], [False])(batch)
        for fold in FOLDS
    ]
    original_multiply = np.multiply
    weighted_row_counts = []

    def multiply_spy(vectors, *args, **kwargs):
        if vectors.shape[1] == KERNEL_MAP.n_components + 1:
            weighted_row_counts.append(len(vectors))
        return original_multiply(vectors, *args, **kwargs)

    monkeypatch.setattr(np, "multiply", multiply_spy)
    combined_stats = svm._hinge_statistics(
        KERNEL_MAP, FOLDS, [initial_path] * len(FOLDS), [False] * len(FOLDS)
    )(batch)
    assert combined_stats.tolist() == np.hstack(per_fold_stats).tolist()
    assert sum(weighted_row_counts) == len(batch)


def test_hinge_statistics_reuse_buffer_across_slices_and_match_reference(monkeypatch):
    batch = make_labelled_batch(2 * svm.ROWS_PER_SLICE + 5)
    original_mapper = KernelMap.mapper
    buffers = []
    weights = np.random.default_rng(1).normal(
        0, 1, (len(FOLDS), KERNEL_MAP.n_components + 1)
    )
    vectors = np.column_stack(
        [KERNEL_MAP.mapper()(batch["features"]), np.ones(len(batch))]
    )
    signed_vectors = vectors * (2 * batch["label"].to_numpy()[:, None] - 1)

    def mapper_spy(features, out=None):
        buffers.append(original_mapper(KERNEL_MAP, same_digits=False)(features, out))
        return buffers[-1]

    monkeypatch.setattr(KernelMap, "mapper", lambda self, same_digits: mapper_spy)
    paths = [(fold_weights[None], np.array([0.5])) for fold_weights in weights]
    sums = svm._hinge_statistics(KERNEL_MAP, FOLDS, paths, [False] * len(FOLDS))(
        batch
    ).reshape(len(FOLDS), -1)
    assert sum(map(len, buffers)) == len(batch) and np.shares_memory(
        buffers[0], buffers[1]
    )
    for fold in FOLDS:
        train_vectors = signed_vectors[batch["fold"].to_numpy() != fold]
        slack = 1 - train_vectors @ weights[fold]
        smooth_abs = np.hypot(slack, 0.5)
        slope = (1 + slack / smooth_abs) / 2
        hessian = (train_vectors.T * 0.5**2 / (2 * smooth_abs**3)) @ train_vectors
        loss = (slack + smooth_abs).sum() / 2
        gap = slack @ ((slack > 0) - slope)
        expected = np.hstack(
            [loss, gap, -slope @ train_vectors, hessian[np.triu_indices(len(hessian))]]
        )
        np.testing.assert_allclose(sums[fold], expected, rtol=1e-11, atol=1e-11)
