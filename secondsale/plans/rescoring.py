"""Refresh predictions as new log batches arrive, without retraining."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, greatest, size, zip_with

from secondsale.features.stages import TEST, TRAIN, combine_pair_sets
from secondsale.functions.scores import hard_label
from secondsale.functions.vectors import feature_array
from secondsale.learning.ensemble import Ensemble
from secondsale.learning.preprocessing import deduplicate_pairs
from secondsale.plans.feature_refresh import FeatureStore
from secondsale.plans.scoring import (
    PAIR_SCORES,
    deliver_predictions,
    spread_for_scoring,
)
from secondsale.plans.training import train
from secondsale.plans.workflow import MODELS, SCORES
from secondsale.schema import PAIR_KEY
from secondsale.sources.folder import Folder
from secondsale.sources.versions import Version, latest_version, next_version

TEST_PAIRS = "test_pairs"
COMPARISON = "comparison"
CHANGED_LABELS = "changed_labels"

# Tolerance for treating two feature values as equal, relative to the larger value.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LivePredictions:
    """Manages a feature store, one trained ensemble, and scores versioned per refresh."""

    folder: Folder

    @property
    def features(self) -> FeatureStore:
        return FeatureStore(self.folder / "feature_store")

    @property
    def batches(self) -> frozenset[int]:
        """The batch numbers included in the published predictions."""
        return self._scored.batches

    def start(
        self,
        log: DataFrame,
        profiles: DataFrame,
        train_pairs: DataFrame,
        test_pairs: DataFrame,
    ) -> None:
        """Build features, train the ensemble and publish the initial predictions, replacing any existing ones."""
        self.folder.write_table(TEST_PAIRS, test_pairs)
        features = self.features.build(
            log, profiles, combine_pair_sets(train_pairs, test_pairs)
        )
        train(
            features.filter(col("pair_set") == TRAIN).drop("pair_set"),
            self.folder / MODELS,
        )
        self._deliver(self._scored.emptied())

    def refresh(self, batches: DataFrame) -> DataFrame:
        """Ingest new batches, overwrite the prediction file, and return the latest ``comparison``.

        Scores are brought up to date even if a previous call stopped between refreshing features and scoring.
        """
        self.features.refresh(batches)
        if self.features.batches != self.batches:
            self._deliver(self._scored)
        return self.comparison()

    def comparison(self) -> DataFrame:
        """Return each test pair's changed-feature count and its score and label before and after the latest refresh."""
        return self._scored.read(COMPARISON).drop("version")

    def changed_labels(self) -> DataFrame:
        """Return the comparison rows whose predicted label changed and so need follow-up."""
        return self._scored.read(CHANGED_LABELS).drop("version")

    @property
    def _scored(self) -> Version:
        return latest_version(self.folder / "score_versions")

    def _deliver(self, previous: Version) -> None:
        features = self.features.read().filter(col("pair_set") == TEST)
        pairs = spread_for_scoring(
            deduplicate_pairs(features), features.count()
        ).withColumn("values", feature_array())
        with next_version(previous, self.features.batches, replace=True) as draft:
            draft.write(PAIR_SCORES, Ensemble.load(self.folder / MODELS).score(pairs))
            scores = draft.read(PAIR_SCORES)
            draft.write(
                COMPARISON,
                _compare_scores(
                    previous.read(PAIR_SCORES) if previous.n_parts else scores, scores
                ),
            )
            draft.write(
                CHANGED_LABELS,
                draft.read(COMPARISON).filter("old_label != new_label").drop("version"),
            )
            test_pairs = self.folder.read_table(TEST_PAIRS)
            deliver_predictions(
                test_pairs, scores.drop("values", "version"), self.folder / SCORES
            )


def _compare_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    old_df, new_df = (
        scores.select(
            *PAIR_KEY,
            col("values").alias(prefix),
            col("score").alias(f"{prefix}_score"),
        )
        for prefix, scores in (("old", old_scores), ("new", new_scores))
    )
    changed_flags = zip_with(
        "old", "new", lambda a, b: F.abs(a - b) > TOLERANCE * greatest(a, b)
    )
    return old_df.join(new_df, PAIR_KEY).select(
        *PAIR_KEY,
        size(array_remove(changed_flags, False)).alias("n_changed"),
        "old_score",
        "new_score",
        *[
            hard_label(col(f"{prefix}_score")).alias(f"{prefix}_label")
            for prefix in ("old", "new")
        ],
    )
