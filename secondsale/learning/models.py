"""Classifier interfaces for cross-validation, and an adapter for MLlib classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple, Protocol

from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from secondsale.functions.scores import hard_label
from secondsale.learning.flat_forest import FlatForest, flatten, predict_forests
from secondsale.learning.preprocessing import TrainingSet
from secondsale.session import MAX_ROWS_PER_TASK
from secondsale.sources.folder import Folder

SEED = 2019
DEFAULT_PROBABILITY = 0.5
N_TREES, MAX_DEPTH, MIN_LEAF_ROWS = 60, 7, 20

# Caching node IDs for 60 trees across two levels roughly doubles the memory used per row.
ROWS_PER_CORE_WITH_NODES = MAX_ROWS_PER_TASK // 2


class Prediction(NamedTuple):
    """A model's positive-class probability and predicted 0/1 label."""

    score: Column
    label: Column


class Model(Protocol):
    @staticmethod
    def predict(
        models: Sequence[Any], rows: DataFrame, prefix: str
    ) -> tuple[DataFrame, list[Prediction]]:
        """Apply several models of this type to ``features``, adding only columns that start with ``prefix``."""

    def save(self, folder: Folder) -> dict[str, Any]:
        """Write any model artifacts to ``folder`` and return the remaining state as JSON-serialisable values."""

    @classmethod
    def load(cls, folder: Folder, saved: dict[str, Any]) -> Model: ...


class Learner(Protocol):
    """Trains one model family. Its ``settings`` determine whether a saved model can be reused."""

    name: str
    settings: dict[str, Any]
    score_without_rows: float | None

    def fit(
        self,
        training: TrainingSet,
        folds: Sequence[int],
        on_fitted: Callable[[int, Model], None],
    ) -> None:
        """Fit one model per held-out fold, calling ``on_fitted(fold, model)`` as each one completes."""


@dataclass(frozen=True)
class ConstantModel:
    """Constant-score fallback for training data that does not contain both classes."""

    score: float | None

    @staticmethod
    def predict(
        models: Sequence[ConstantModel], rows: DataFrame, prefix: str
    ) -> tuple[DataFrame, list[Prediction]]:
        scores = [lit(model.score).cast("double") for model in models]
        return rows, [Prediction(score, hard_label(score)) for score in scores]

    def save(self, folder: Folder) -> dict[str, Any]:
        return {"score": self.score}

    @classmethod
    def load(cls, folder: Folder, saved: dict[str, Any]) -> ConstantModel:
        return cls(saved["score"])


@dataclass(frozen=True)
class MllibModel:
    fitted: PredictionModel

    @staticmethod
    def predict(
        models: Sequence[MllibModel], rows: DataFrame, prefix: str
    ) -> tuple[DataFrame, list[Prediction]]:
        if all(model._flat for model in models):
            rows = rows.withColumn(
                prefix, predict_forests([model._flat for model in models])
            )
            scores = [col(prefix)[index] for index in range(len(models))]
            return rows, [Prediction(score, hard_label(score)) for score in scores]
        rows = rows.withColumn(f"{prefix}_vector", array_to_vector("features"))
        predictions = []
        for index, model in enumerate(models):
            rows, score = model._apply(rows, f"{prefix}_vector", f"{prefix}_{index}")
            predictions.append(Prediction(score, hard_label(score)))
        return rows, predictions

    @cached_property
    def _flat(self) -> FlatForest | None:
        return flatten(self.fitted)

    def _apply(
        self, rows: DataFrame, vector: str, output: str
    ) -> tuple[DataFrame, Column]:
        model = self.fitted.copy().setFeaturesCol(vector)
        if not model.hasParam("probabilityCol"):
            return model.setPredictionCol(output).transform(rows), col(output)
        model.setProbabilityCol(output).setRawPredictionCol("").setPredictionCol("")
        return model.transform(rows), vector_to_array(output)[1]

    def save(self, folder: Folder) -> dict[str, Any]:
        self.fitted.write().overwrite().save((folder / "mllib").path)
        return {}

    @classmethod
    def load(cls, folder: Folder, saved: dict[str, Any]) -> MllibModel:
        return cls(
            DefaultParamsReader.loadParamsInstance(
                (folder / "mllib").path, folder.spark
            )
        )


@dataclass(frozen=True)
class MllibLearner:
    """Adapter for any MLlib probabilistic classifier, or any regressor that averages labels."""

    name: str
    estimator: Predictor
    score_without_rows: float | None = DEFAULT_PROBABILITY

    @property
    def settings(self) -> dict[str, Any]:
        params = {
            param.name: str(value)
            for param, value in self.estimator.extractParamMap().items()
        }
        return {"estimator": type(self.estimator).__name__, **params}

    def fit(
        self,
        training: TrainingSet,
        folds: Sequence[int],
        on_fitted: Callable[[int, Model], None],
    ) -> None:
        """Fit one model per fold. If memory allows, cache node IDs to avoid re-traversing the trees at each level."""
        learner, rows_per_core = self, MAX_ROWS_PER_TASK
        if self.estimator.hasParam("cacheNodeIds") and training.room_for_fits(
            ROWS_PER_CORE_WITH_NODES
        ):
            learner = replace(
                self, estimator=self.estimator.copy({self.estimator.cacheNodeIds: True})
            )
            rows_per_core = ROWS_PER_CORE_WITH_NODES

        def fit_fold(rows: DataFrame, fold: int) -> None:
            on_fitted(fold, learner.fit_rows(rows.filter(col("fold") != fold)))

        training.map_fits(fit_fold, folds, rows_per_core)

    def fit_rows(self, rows: DataFrame) -> MllibModel:
        train_df = rows.select("label", array_to_vector("features").alias("features"))
        return MllibModel(self.estimator.copy().fit(train_df))


def random_forest(
    n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH,
    min_leaf_rows: int = MIN_LEAF_ROWS,
    seed: int = SEED,
) -> MllibLearner:
    """Create a learner for bootstrapped Gini trees, scored by the mean fraction of positives in a row's leaves.

    For 0/1 labels, Gini impurity is exactly twice the variance, so MLlib's regressor grows the
    same trees as its classifier. However, the classifier then prunes sibling leaves with the same
    majority class. When repeat buyers are rare, this merges nearly every leaf and destroys the ranking.
    """
    forest = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        seed=seed,
    )
    return MllibLearner("forest", forest)


def logistic_regression(penalty: float = 0.005) -> MllibLearner:
    """Create a learner minimising mean log loss plus ``penalty`` times the weights' squared L2 norm, to convergence."""
    # MLlib halves regParam, and by default would standardise the already scaled features again.
    classifier = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=500
    )
    return MllibLearner("logistic", classifier, score_without_rows=None)
