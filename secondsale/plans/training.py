"""The training job: select and scale features, cross-validate each model family, save and report."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from secondsale.evaluation.metrics import (
    CONFUSION_COUNTS,
    auc,
    compute_confusion_counts,
    compute_roc_curve,
    unpivot_scores,
)
from secondsale.functions.scores import blend
from secondsale.learning.cross_validation import FoldModels, ModelShelf, cross_validate
from secondsale.learning.ensemble import TRAINING_RECORD
from secondsale.learning.folds import FOLDS
from secondsale.learning.models import Learner, random_forest
from secondsale.learning.preprocessing import TrainingSet
from secondsale.learning.svm import KernelSvm
from secondsale.session import map_concurrently
from secondsale.sources.fingerprints import fingerprint
from secondsale.sources.folder import Folder

OUT_OF_FOLD_SCORES = "out_of_fold_scores"
REPORT = "report"
ROC_CURVES = "roc_curves"


@dataclass(frozen=True)
class TrainingRun:
    """The models of a possibly partial run. ``reused`` holds the (family, fold) of those loaded instead of fitted."""

    output: Folder
    training: TrainingSet
    families: Sequence[FoldModels]
    reused: frozenset[tuple[str, int]]

    def out_of_fold_scores(self) -> DataFrame:
        """Return every training row with each family's score and predictions, and the blended ``score``.

        The blended score is only defined for folds in which every family has a model.
        """
        scored = reduce(
            lambda df, family: family.with_out_of_fold_score(df),
            self._begun,
            self.training.rows,
        )
        score_cols = [
            family.score_column if family.models else lit(None).cast("double")
            for family in self.families
        ]
        return scored.drop("features", "part").withColumn("score", blend(*score_cols))

    def roc_curves(self) -> DataFrame:
        """Save and return the ROC curve of each model, and of the blend, on its held-out fold."""
        return self.output.save(
            ROC_CURVES, compute_roc_curve(self._scores_by_model(), ["model", "fold"])
        )

    def report(self) -> DataFrame:
        """Save and return evaluation metrics for each model and for the blend.

        AUC is measured on a model's held-out fold, confusion counts on its training rows.
        """
        validation_auc = auc(self._scores_by_model(), ["model", "fold"])
        train_predictions = reduce(
            DataFrame.unionByName, map(self._training_decisions, self._begun)
        )
        n_valid = col("n_pos") + col("n_neg")
        report = validation_auc.join(
            compute_confusion_counts(train_predictions, ["model", "fold"]),
            ["model", "fold"],
            "left",
        ).select(
            "model",
            "fold",
            (self.training.count() - n_valid).alias("n_train"),
            (self.training.count(label=1) - col("n_pos")).alias("n_train_pos"),
            n_valid.alias("n_valid"),
            "auc",
            *[
                when(col("model") != "blend", coalesce(name, lit(0))).alias(name)
                for name in CONFUSION_COUNTS
            ],
        )
        return self.output.save(REPORT, report)

    @property
    def _begun(self) -> list[FoldModels]:
        return [family for family in self.families if family.models]

    @cached_property
    def _saved_scores(self) -> DataFrame:
        return self.output.save(OUT_OF_FOLD_SCORES, self.out_of_fold_scores())

    def _scores_by_model(self) -> DataFrame:
        score_cols = {family.name: family.score_column for family in self._begun} | {
            "blend": "score"
        }
        return unpivot_scores(self._saved_scores, ["fold", "label"], score_cols).dropna(
            subset="score"
        )

    def _training_decisions(self, family: FoldModels) -> DataFrame:
        return self._saved_scores.select(
            lit(family.name).alias("model"),
            col("fold").alias("own_fold"),
            "label",
            explode(family.decisions_column).alias("fold", "predicted"),
        ).filter(col("fold") != col("own_fold"))


def train(
    features: DataFrame,
    output: Folder,
    learners: Sequence[Learner] | None = None,
    *,
    resume: bool = False,
    max_fits: int | None = None,
) -> TrainingRun:
    """Train five models per learner, by default kernel SVMs and random forests, on a labelled feature table.

    The selector, scaler and folds are saved before the first fit, and each model as soon as it is fitted.
    A run overwrites the previous one in ``output``. With ``resume``, it reuses the completed work of an
    interrupted run on the same selection from unchanged files, and fits only the missing models. ``max_fits``
    caps the number of new models, so that a long training job can be split across several cluster slots.
    """
    learners = learners or (KernelSvm(), random_forest())
    input_fingerprint = fingerprint(features)
    previous_record = output.read_record(TRAINING_RECORD) or {}
    if (
        resume
        and input_fingerprint
        and previous_record.get("inputs") == input_fingerprint
    ):
        training_set, run_id = TrainingSet.load(output), previous_record["run_id"]
    else:
        output.write_record(TRAINING_RECORD, {})
        training_set, run_id = TrainingSet.prepare(features, output), uuid.uuid4().hex
    record = {"run_id": run_id, "inputs": input_fingerprint}
    output.write_record(TRAINING_RECORD, record)

    model_store = ModelShelf(output, run_id)
    reused = frozenset(
        (learner.name, fold)
        for learner in learners
        for fold in FOLDS
        if model_store.holds(learner, fold)
    )
    missing = [
        (learner.name, fold)
        for learner in learners
        for fold in FOLDS
        if (learner.name, fold) not in reused
    ]
    to_fit = missing[:max_fits]

    def load_or_fit_models(learner: Learner) -> FoldModels:
        loaded = model_store.load(
            learner.name, [fold for fold in FOLDS if (learner.name, fold) in reused]
        )
        fitted = cross_validate(
            training_set,
            learner,
            [fold for fold in FOLDS if (learner.name, fold) in to_fit],
            model_store,
        )
        return FoldModels(learner.name, {**loaded.models, **fitted.models})

    families = map_concurrently(output.spark, load_or_fit_models, learners)
    if to_fit == missing:
        output.write_record(
            TRAINING_RECORD, record | {"families": [family.name for family in families]}
        )
    return TrainingRun(output, training_set, families, reused)
