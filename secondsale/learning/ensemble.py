"""The trained ensemble used for scoring: the preprocessor and the fold models of each model family."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from secondsale.functions.scores import blend
from secondsale.learning.cross_validation import FoldModels, ModelShelf
from secondsale.learning.preprocessing import Preprocessor
from secondsale.sources.folder import Folder

# Metadata record with the training run ID and, once all models are saved, the model family names.
TRAINING_RECORD = "training"


@dataclass(frozen=True)
class Ensemble:
    preprocessor: Preprocessor
    families: Sequence[FoldModels]

    @classmethod
    def load(cls, folder: Folder) -> Ensemble:
        """Load the ensemble from a completed training run without refitting."""
        record = folder.require_record(TRAINING_RECORD)
        if "families" not in record:
            raise FileNotFoundError(
                f"The training run in {folder.path} has not finished"
            )
        model_store = ModelShelf(folder, record["run_id"])
        return cls(
            Preprocessor.load(folder),
            [model_store.load(family) for family in record["families"]],
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns with each model family's mean probability and the blended ``score``.

        This is a projection with no shuffle, so it also works on streaming DataFrames.
        """
        df = self.preprocessor.transform(features)
        for family in self.families:
            df = family.with_mean_score(df)
        return df.drop("features").withColumn(
            "score", blend(*[family.score_column for family in self.families])
        )
