"""Convert a feature table to model input, using the same preprocessing for training and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, spark_partition_id

from secondsale.learning.folds import FOLD_KEYS, assign_folds_with_counts
from secondsale.learning.scaling import Scaler
from secondsale.learning.selection import N_SELECTED, Selector
from secondsale.operators.copies import explode_copies
from secondsale.schema import FEATURES, PAIR_KEY
from secondsale.session import (
    MAX_ROWS_PER_TASK,
    Item,
    Result,
    map_concurrently,
    run_concurrently,
)
from secondsale.sources.folder import Folder

TRAINING_ROWS = "training_rows"

# Random forests sample per partition, so partitioning must depend only on the data to be reproducible.
MIN_PARTITIONS = 3
ROWS_PER_PARTITION = 100_000


def deduplicate_pairs(features: DataFrame) -> DataFrame:
    """Return one feature row per user-seller pair. Duplicate rows of a pair have identical features."""
    return features.select(*PAIR_KEY, *FEATURES).dropDuplicates(PAIR_KEY)


@dataclass(frozen=True)
class Preprocessor:
    """Feature selection on raw values, followed by the scaling that the RBF kernel requires."""

    selector: Selector
    scaler: Scaler

    @classmethod
    def fit(cls, features: DataFrame, k: int = N_SELECTED) -> Preprocessor:
        spark = features.sparkSession
        return cls(
            *run_concurrently(
                spark, lambda: Selector.fit(features, k), lambda: Scaler.fit(features)
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> Preprocessor:
        return cls(Selector.load(folder), Scaler.load(folder))

    def save(self, folder: Folder) -> None:
        self.selector.save(folder)
        self.scaler.save(folder)

    def transform(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns with a ``features`` array of the selected features' scaled values."""
        return features.withColumn(
            "features", array(*map(self.scaler.scaled, self.selector.kept))
        ).drop(*FEATURES)


@dataclass(frozen=True)
class TrainingSet:
    """Saved training rows with ``user_id``, ``seller_id``, ``label``, ``fold``, a ``features`` array and ``part``.

    ``part`` pins each row to one of ``n_parts`` partitions for every fit, so the same seed
    produces the same model on any cluster.

    The selector and scaler are fitted on all rows before the fold split, so validation metrics
    are slightly optimistic. Use ``select_features_by_fold`` to check whether this leakage matters.
    """

    preprocessor: Preprocessor
    rows: DataFrame
    n_parts: int

    @classmethod
    def prepare(
        cls, features: DataFrame, output: Folder, k: int = N_SELECTED
    ) -> TrainingSet:
        """Fit and save the selector and scaler, then save the scaled rows with their fold assignments."""
        preprocessor, folds, n_rows = run_concurrently(
            output.spark,
            lambda: Preprocessor.fit(features, k),
            lambda: assign_folds_with_counts(features),
            features.count,
        )
        preprocessor.save(output)
        pairs_with_counts = folds.join(
            preprocessor.transform(deduplicate_pairs(features)), PAIR_KEY
        )
        n_parts = max(MIN_PARTITIONS, math.ceil(n_rows / ROWS_PER_PARTITION))
        df = explode_copies(pairs_with_counts, FOLD_KEYS, n_parts).withColumn(
            "part", spark_partition_id()
        )
        output.write_record(TRAINING_ROWS, {"n_parts": n_parts})
        return cls(preprocessor, output.save(TRAINING_ROWS, df), n_parts)

    @classmethod
    def load(cls, folder: Folder) -> TrainingSet:
        return cls(
            Preprocessor.load(folder),
            folder.read_table(TRAINING_ROWS),
            **folder.require_record(TRAINING_ROWS),
        )

    @property
    def n_features(self) -> int:
        return len(self.preprocessor.selector.kept)

    @cached_property
    def counts(self) -> dict[tuple[int, int], int]:
        """Row counts for each (fold, label) present in the data."""
        return {
            (fold, label): n_rows
            for fold, label, n_rows in self.rows.groupBy("fold", "label")
            .count()
            .collect()
        }

    def count(self, fold: int | None = None, label: int | None = None) -> int:
        """Return the row count, optionally filtered by fold and label."""
        return sum(
            n
            for key, n in self.counts.items()
            if fold in (None, key[0]) and label in (None, key[1])
        )

    def labels_in(self, fold: int) -> set[int]:
        return {label for row_fold, label in self.counts if row_fold == fold}

    def labels_outside(self, fold: int) -> set[int]:
        return {label for row_fold, label in self.counts if row_fold != fold}

    def room_for_fits(self, rows_per_core: int) -> int:
        """Return how many fits can run concurrently when each caches its own copy of the rows."""
        return (
            self.rows.sparkSession.sparkContext.defaultParallelism
            * rows_per_core
            // max(self.count(), 1)
        )

    def map_fits(
        self,
        fit: Callable[[DataFrame, Item], Result],
        items: Sequence[Item],
        rows_per_core: int = MAX_ROWS_PER_TASK,
    ) -> list[Result]:
        """Call ``fit(df, item)`` for each item, with rows partitioned by ``part`` and sorted within partitions.

        The core count affects only concurrency. MLlib caches a copy of the rows per fit, so fits run concurrently
        only to the extent that a single fit leaves cores idle. The rows are shuffled and sorted once for all fits.
        """
        spark = self.rows.sparkSession
        max_concurrency = max(min(len(items), self.room_for_fits(rows_per_core)), 1)
        df = (
            self.rows.repartitionById(self.n_parts, "part")
            .sortWithinPartitions(*FOLD_KEYS)
            .persist()
        )
        try:
            df.count()
            return map_concurrently(
                spark, lambda item: fit(df, item), items, max_concurrency
            )
        finally:
            df.unpersist()
