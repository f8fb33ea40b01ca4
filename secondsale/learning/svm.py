"""A soft-margin SVM with an RBF kernel and calibrated probabilities.

Minimizes half the squared weight norm plus ``cost`` times the total hinge loss, on features transformed
by a ``KernelMap``. Newton's method needs a smooth loss, so the solver uses a hyperbolic approximation of
the hinge. It reduces the smoothing in stages, warm-starting each one, until the duality gap of the exact
hinge loss is small. All folds share roughly 15 to 30 passes over the data, and the mapped vectors, ten
times the size of the features, are never materialized. MLlib's ``LinearSVC`` would need them cached,
and on the order of a hundred passes per fold.

Regularization constrains the step less as the dataset grows, and the loss has almost no curvature away
from the hinge point, so plain Newton steps can overshoot repeatedly. Affected folds switch to the curvature
of the primal-dual method, which has the same solution. See Chan, Golub and Mulet, "A Nonlinear Primal-Dual
Method for Total Variation-Based Image Restoration", 1999.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, posexplode

from secondsale.learning.calibration import Sigmoid, fit_sigmoids
from secondsale.learning.kernel import GAMMA, N_COMPONENTS, KernelMap
from secondsale.learning.models import SEED, DEFAULT_PROBABILITY, Model, Prediction
from secondsale.learning.newton import TaylorExpansion, ConvergenceError, minimize
from secondsale.learning.preprocessing import TrainingSet
from secondsale.operators.partition_sums import packed, sum_statistics
from secondsale.session import choose_core_aligned_task_count
from secondsale.sources.folder import Folder
from secondsale.sources.scratch import temporary_folder

# Hinge smoothing width per stage. Intermediate solutions are only warm starts, so they use a looser tolerance.
SMOOTHING_SCHEDULE = [2 * 0.5**step for step in range(30)]
TOLERANCE_ON_THE_WAY, TOLERANCE = 5e-3, 1e-3

# After MAX_OVERSHOOTS, per-row dual variables are recomputed from the last REPLAYED_STEPS iterates rather than stored.
MAX_OVERSHOOTS, REPLAYED_STEPS = 3, 8

# Small enough for a slice's mapped vectors to fit in the CPU cache.
ROWS_PER_SLICE = 1_024

# Avoid small tasks: each one returns a Hessian per fold on every pass, regardless of its row count.
MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class KernelSvmModel:
    """A fitted kernel SVM. ``weights`` has one entry per kernel map component, followed by the bias."""

    kernel_map: KernelMap
    weights: list[float]
    sigmoid: Sigmoid

    @staticmethod
    def predict(
        models: Sequence[KernelSvmModel], rows: DataFrame, prefix: str
    ) -> tuple[DataFrame, list[Prediction]]:
        """Score rows with each model. The margin's sign determines the class, not the calibrated probability."""
        kernel_map = models[0].kernel_map
        if any(model.kernel_map != kernel_map for model in models):
            raise ValueError(
                "SVMs that are applied together must share their kernel map"
            )
        rows = rows.withColumn(
            prefix, _margins(kernel_map, np.array([model.weights for model in models]))
        )
        margins = [col(prefix)[index] for index in range(len(models))]
        return rows, [
            Prediction(model.sigmoid.probability(margin), (margin > 0).cast("int"))
            for model, margin in zip(models, margins)
        ]

    def save(self, folder: Folder) -> dict[str, Any]:
        self.kernel_map.save(folder)
        return {"weights": self.weights, "sigmoid": self.sigmoid._asdict()}

    @classmethod
    def load(cls, folder: Folder, saved: dict[str, Any]) -> KernelSvmModel:
        return cls(
            KernelMap.load(folder), saved["weights"], Sigmoid(**saved["sigmoid"])
        )


@dataclass(frozen=True)
class KernelSvm:
    """Kernel SVM learner. Trains until the relative duality gap, which bounds suboptimality, is within ``max_gap``."""

    cost: float = 35.0
    gamma: float = GAMMA
    n_components: int = N_COMPONENTS
    max_gap: float = 0.008
    seed: int = SEED
    name: str = "svm"
    score_without_rows: float | None = DEFAULT_PROBABILITY

    @property
    def settings(self) -> dict[str, Any]:
        return asdict(self)

    def fit(
        self,
        training: TrainingSet,
        folds: Sequence[int],
        on_fitted: Callable[[int, Model], None],
    ) -> None:
        rows = training.rows.select("fold", "label", "features")
        if len(folds) == 1:
            rows = rows.filter(col("fold") != folds[0])
        kernel_map = KernelMap.draw(
            training.n_features, self.seed, self.gamma, self.n_components
        )
        with packed(
            rows,
            choose_core_aligned_task_count(
                rows.sparkSession, training.count(), MIN_ROWS_PER_TASK
            ),
        ) as blocks:
            weights = self._solve(_Objective(blocks, kernel_map, folds, self.cost))
        sigmoids = _calibrate(rows, kernel_map, folds, weights)
        for fold, fold_weights in zip(folds, weights.tolist()):
            on_fitted(fold, KernelSvmModel(kernel_map, fold_weights, sigmoids[fold]))

    def _solve(self, objective: _Objective) -> np.ndarray:
        initial = np.zeros(objective.shape)
        previous = None
        for smoothing in SMOOTHING_SCHEDULE:
            objective.smoothing = smoothing
            weights = minimize(objective.expand, initial, TOLERANCE_ON_THE_WAY)
            if objective.gap <= self.max_gap:
                return minimize(objective.expand, weights, TOLERANCE)
            # The solution is roughly linear in the smoothing, so extrapolate by half the last change.
            initial = (
                weights if previous is None else weights + (weights - previous) / 2
            )
            previous = weights
        raise ConvergenceError(
            f"The SVM's duality gap stayed at {objective.gap:.2g} of its objective"
        )


@dataclass
class _DescentState:
    """Tracks one fold's accepted (weights, smoothing) iterates and the number of trials that increased the loss."""

    taken: list[tuple[np.ndarray, float]] = field(default_factory=list)
    loss: float = np.inf
    n_overshoots: int = 0

    def path_to(
        self, weights: np.ndarray, smoothing: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and smoothings needed to compute the dual variables, ending with the given trial."""
        history = (
            self.taken[-REPLAYED_STEPS:] if self.n_overshoots >= MAX_OVERSHOOTS else []
        )
        return tuple(map(np.array, zip(*history, (weights, smoothing))))

    def record(self, weights: np.ndarray, smoothing: float, loss: float) -> None:
        if loss > self.loss and smoothing == self.taken[-1][1]:
            self.n_overshoots += 1
        else:
            self.taken.append((weights.copy(), smoothing))
            self.loss = loss


class _Objective:
    """Per-fold objectives, divided by the cost. ``gap`` is the largest relative duality gap at the last evaluation."""

    def __init__(
        self, rows: DataFrame, kernel_map: KernelMap, folds: Sequence[int], cost: float
    ) -> None:
        self._rows = rows
        self._n_partitions = rows.rdd.getNumPartitions()
        self._kernel_map = kernel_map
        self._folds = folds
        self._cost = cost
        self._descents = [_DescentState() for _ in folds]
        self.shape = len(folds), kernel_map.n_components + 1
        self.smoothing = SMOOTHING_SCHEDULE[0]
        self.gap = np.inf

    def expand(self, weights: np.ndarray, solved: np.ndarray) -> TaylorExpansion:
        """Compute loss, gradient and Hessian in one pass. Hessians dominate runtime, so ``solved`` folds skip them."""
        n_folds, n_weights = self.shape
        paths = [
            descent.path_to(trial, self.smoothing)
            for descent, trial in zip(self._descents, weights)
        ]
        statistics_fn = _hinge_statistics(
            self._kernel_map, self._folds, paths, solved.tolist()
        )
        sums = sum_statistics(self._rows, statistics_fn, self._n_partitions).reshape(
            n_folds, -1
        )
        penalized = np.column_stack([weights[:, :-1], np.zeros(n_folds)])
        loss = sums[:, 0] + (penalized**2).sum(axis=1) / (2 * self._cost)
        self.gap = (sums[:, 1] / loss).max()
        for descent, trial, fold_loss in zip(self._descents, weights, loss):
            descent.record(trial, self.smoothing, fold_loss)
        hessian, (row, column) = np.empty(
            (n_folds, n_weights, n_weights)
        ), np.triu_indices(n_weights)
        hessian[:, row, column] = hessian[:, column, row] = sums[:, n_weights + 2 :]
        # The bias is not regularized. Its diagonal term is only added to keep the Newton steps finite.
        return TaylorExpansion(
            loss,
            sums[:, 2 : n_weights + 2] + penalized / self._cost,
            hessian + np.eye(n_weights) / self._cost,
        )


def _hinge_statistics(
    kernel_map: KernelMap,
    folds: Sequence[int],
    paths: Sequence[tuple[np.ndarray, np.ndarray]],
    solved: Sequence[bool],
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a function that returns a batch's hinge statistics as one flat array.

    For each fold, the array holds the loss, duality gap, gradient and upper triangle of the Hessian,
    evaluated at the last iterate in the fold's path.
    """
    map_features = kernel_map.mapper(same_digits=False)
    n_weights = kernel_map.n_components + 1
    # All folds start from the same weights, so a row initially contributes the same to every fold that trains on it.
    can_share_terms = not any(solved) and all(
        all(map(np.array_equal, path, paths[0])) for path in paths
    )

    def estimate_duals(residuals: np.ndarray, smoothings: np.ndarray) -> np.ndarray:
        """Estimate each row's dual variable in [-1, 1], which indicates its side of the hinge at the solution."""
        dual = residuals[0] / np.sqrt(residuals[0] ** 2 + smoothings[0] ** 2)
        for (previous, current), smoothing in zip(pairwise(residuals), smoothings[1:]):
            smooth_abs = np.sqrt(previous**2 + smoothing**2)
            dual = np.clip(
                (previous + (1 - dual * previous / smooth_abs) * (current - previous))
                / smooth_abs,
                -1,
                1,
            )
        return dual

    def compute_terms(
        rows: pa.RecordBatch, fold_indices: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the rows' contributions to the sums and Hessians of the given folds, which all train on them.

        The folds share one matrix product for margins and one for gradients. Vectors are stored in
        column-major order in two buffers that are reused across slices.
        """
        sums = np.zeros((len(fold_indices), n_weights + 2))
        hessians = np.zeros((len(fold_indices), n_weights, n_weights))
        weights = np.vstack([paths[fold_idx][0] for fold_idx in fold_indices])
        offsets = np.cumsum(
            [0, *(len(paths[fold_idx][0]) for fold_idx in fold_indices)]
        )
        smoothing = np.array([paths[fold_idx][1][-1:] for fold_idx in fold_indices])
        labels = rows["label"].to_numpy()
        features = rows["features"]
        buffers = np.empty((2, ROWS_PER_SLICE * n_weights))
        product = np.empty((n_weights, n_weights))
        for start in range(0, len(rows), ROWS_PER_SLICE):
            signs = 2.0 * labels[start : start + ROWS_PER_SLICE] - 1
            vectors, scaled_vectors = (
                buffer[: len(signs) * n_weights].reshape(n_weights, -1).T
                for buffer in buffers
            )
            map_features(features.slice(start, ROWS_PER_SLICE), vectors[:, :-1])
            vectors[:, -1] = 1
            residuals = 1 - signs * (weights @ vectors.T)
            residual = residuals[offsets[1:] - 1]
            smooth_abs = np.sqrt(residual**2 + smoothing**2)
            slope = (1 + residual / smooth_abs) / 2
            sums[:, 0] += (residual + smooth_abs).sum(axis=1) / 2
            sums[:, 1] += (residual * ((residual > 0) - slope)).sum(axis=1)
            sums[:, 2:] -= (slope * signs) @ vectors
            for i, fold_idx in enumerate(fold_indices):
                if not solved[fold_idx]:
                    dual = estimate_duals(
                        residuals[offsets[i] : offsets[i + 1]], paths[fold_idx][1]
                    )
                    curvature = (1 - dual * residual[i] / smooth_abs[i]) / (
                        2 * smooth_abs[i]
                    )
                    np.multiply(
                        vectors, np.sqrt(curvature)[:, None], out=scaled_vectors
                    )
                    hessians[i] += np.matmul(
                        scaled_vectors.T, scaled_vectors, out=product
                    )
        return sums, hessians

    def compute_statistics(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((len(folds), n_weights + 2))
        hessians = np.zeros((len(folds), n_weights, n_weights))
        row_folds = batch["fold"].to_numpy()
        for row_fold in np.unique(row_folds):
            if fold_indices := [
                fold_idx for fold_idx, fold in enumerate(folds) if fold != row_fold
            ]:
                terms = compute_terms(
                    batch.filter(row_folds == row_fold),
                    fold_indices[:1] if can_share_terms else fold_indices,
                )
                sums[fold_indices] += terms[0]
                hessians[fold_indices] += terms[1]
        row, column = np.triu_indices(n_weights)
        return np.hstack([sums, hessians[:, row, column]]).ravel()

    return compute_statistics


def _margins(kernel_map: KernelMap, weights: np.ndarray) -> Column:
    """Return an array column with the margin of ``features`` for each row of ``weights``."""
    map_features = kernel_map.mapper()

    @arrow_udf("array<double>")
    def svm_margins(features: pa.Array) -> pa.Array:
        margins = (
            np.einsum("ij,kj->ik", map_features(features), weights[:, :-1])
            + weights[:, -1]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, margins.size + 1, len(weights), dtype=np.int32),
            margins.ravel(),
        )

    return svm_margins("features")


def _calibrate(
    rows: DataFrame, kernel_map: KernelMap, folds: Sequence[int], weights: np.ndarray
) -> dict[int, Sigmoid]:
    """Fit each fold's sigmoid on its training rows. The model has few weights, so in-sample bias is negligible."""
    margins = rows.select(
        "fold",
        "label",
        posexplode(_margins(kernel_map, weights)).alias("index", "raw_score"),
    )
    held_out = lit(list(folds))[col("index")]
    training_margins = margins.filter(col("fold") != held_out).select(
        held_out.alias("fold"), "label", "raw_score"
    )
    with temporary_folder(rows.sparkSession) as temp_folder:
        return fit_sigmoids(
            temp_folder.save("margins", training_margins).withColumn("copies", lit(1))
        )
