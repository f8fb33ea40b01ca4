"""Cross-validation that retains each fold's model for validation and later scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, map_from_arrays

from secondsale.functions.scores import blend
from secondsale.learning.folds import FOLDS, select_out_of_fold_score
from secondsale.learning.models import (
    ConstantModel,
    Learner,
    MllibModel,
    Model,
    Prediction,
)
from secondsale.learning.preprocessing import TrainingSet
from secondsale.learning.svm import KernelSvmModel
from secondsale.session import map_concurrently
from secondsale.sources.folder import Folder

MODEL_KINDS = {
    model_cls.__name__: model_cls
    for model_cls in (ConstantModel, MllibModel, KernelSvmModel)
}


@dataclass(frozen=True)
class FoldModels:
    """Fitted models for one model family, keyed by held-out fold."""

    name: str
    models: Mapping[int, Model]

    @property
    def score_column(self) -> str:
        return f"{self.name}_score"

    @property
    def decisions_column(self) -> str:
        return f"{self.name}_decisions"

    def with_mean_score(self, df: DataFrame) -> DataFrame:
        """Add the mean predicted probability across fold models. Intended for rows not used in training."""
        scored_df, predictions = self._predict(df)
        score = blend(*[prediction.score for prediction in predictions.values()])
        return scored_df.select(*df.columns, score.alias(self.score_column))

    def with_out_of_fold_score(self, df: DataFrame) -> DataFrame:
        """Add the out-of-fold probability and a map from each fold to its model's predicted label.

        If the decisions column is not selected, Spark prunes its computation.
        """
        scored_df, predictions = self._predict(df)
        score = select_out_of_fold_score(
            {fold: prediction.score for fold, prediction in predictions.items()}
        )
        labels = array(*[prediction.label for prediction in predictions.values()])
        decisions = map_from_arrays(lit(list(predictions)), labels)
        return scored_df.select(
            *df.columns,
            score.alias(self.score_column),
            decisions.alias(self.decisions_column),
        )

    def _predict(self, df: DataFrame) -> tuple[DataFrame, dict[int, Prediction]]:
        predictions = {}
        for model_cls in dict.fromkeys(map(type, self.models.values())):
            model_group = {
                fold: model
                for fold, model in self.models.items()
                if type(model) is model_cls
            }
            df, group_predictions = model_cls.predict(
                list(model_group.values()), df, f"_{self.name}"
            )
            predictions.update(zip(model_group, group_predictions))
        return df, {fold: predictions[fold] for fold in sorted(predictions)}


@dataclass(frozen=True)
class ModelShelf:
    """Storage for one training run's fold models, under ``<folder>/<family>/fold_<n>``.

    Each model's metadata is written last and includes the run ID, so partially written models and
    stale models from earlier runs are never loaded.
    """

    folder: Folder
    run_id: str

    def save(self, learner: Learner, fold: int, model: Model) -> None:
        model_dir = self._place(learner.name, fold)
        model_dir.write_record("model", {})
        model_state = model.save(model_dir)
        metadata = {
            "run_id": self.run_id,
            "settings": learner.settings,
            "kind": type(model).__name__,
            "saved": model_state,
        }
        model_dir.write_record("model", metadata)

    def holds(self, learner: Learner, fold: int) -> bool:
        """Return whether the fold has a fully saved model that was fitted with the learner's settings."""
        metadata = self._record(learner.name, fold)
        return metadata is not None and metadata["settings"] == learner.settings

    def load(self, family: str, folds: Sequence[int] = FOLDS) -> FoldModels:
        def load_fold(fold: int) -> Model:
            metadata = self._record(family, fold)
            if metadata is None:
                raise FileNotFoundError(
                    f"{self._place(family, fold).path} holds no complete model of this run"
                )
            return MODEL_KINDS[metadata["kind"]].load(
                self._place(family, fold), metadata["saved"]
            )

        return FoldModels(
            family,
            dict(zip(folds, map_concurrently(self.folder.spark, load_fold, folds))),
        )

    def _place(self, family: str, fold: int) -> Folder:
        return self.folder / family / f"fold_{fold}"

    def _record(self, family: str, fold: int) -> dict[str, Any] | None:
        metadata = self._place(family, fold).read_record("model")
        return metadata if metadata and metadata["run_id"] == self.run_id else None


def cross_validate(
    training_set: TrainingSet,
    learner: Learner,
    folds: Sequence[int] = FOLDS,
    model_store: ModelShelf | None = None,
) -> FoldModels:
    """Fit one model per held-out fold, saving each to ``model_store``, if given, as soon as it is fitted.

    Single-class training data produces a constant model that always predicts that class.
    """
    models = {}

    def on_model_fitted(fold: int, model: Model) -> None:
        if model_store:
            model_store.save(learner, fold, model)
        models[fold] = model

    for fold in folds:
        labels = training_set.labels_outside(fold)
        if len(labels) < 2:
            on_model_fitted(
                fold,
                ConstantModel(float(*labels) if labels else learner.score_without_rows),
            )
    if trainable_folds := [fold for fold in folds if fold not in models]:
        learner.fit(training_set, trainable_folds, on_model_fitted)
    return FoldModels(learner.name, {fold: models[fold] for fold in folds})
