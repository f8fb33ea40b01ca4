"""Deterministic stratified folds that depend only on the user-seller pairs, not on randomness or row order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, coalesce, col, explode, lit, when

from secondsale.operators.copies import count_copies, explode_copies
from secondsale.operators.ordered import assign_ntiles
from secondsale.schema import PAIR_KEY

FOLDS = (0, 1, 2, 3, 4)
FOLD_KEYS = [*PAIR_KEY, "label", "fold"]

# Sentinel that matches no row, so holding it out trains on the full dataset.
NO_FOLD = -1


def assign_folds_with_counts(pairs: DataFrame) -> DataFrame:
    """Assign folds and return each distinct (pair, label, fold) with its row count in ``copies``.

    Within each label, rows are sorted by user and seller and split into five contiguous buckets.
    """
    bucketed_df = assign_ntiles(
        count_copies(pairs.select(*PAIR_KEY, "label")), ["label"], PAIR_KEY, len(FOLDS)
    )
    return bucketed_df.withColumnRenamed("block", "fold").select(*FOLD_KEYS, "copies")


def assign_folds(pairs: DataFrame) -> DataFrame:
    """Assign a fold to every labelled row."""
    return explode_copies(assign_folds_with_counts(pairs), FOLD_KEYS)


def expand_to_training_folds(
    df: DataFrame, folds: tuple[int, ...] = FOLDS
) -> DataFrame:
    """Replicate each row for every fold whose model trains on it, overwriting ``fold`` with that fold."""
    return df.withColumn("fold", explode(array_remove(lit(list(folds)), col("fold"))))


def select_out_of_fold_score(scores_by_fold: Mapping[int, Column]) -> Column:
    """Return the score for the row's own fold, or null if that fold has no score."""
    cases = [when(col("fold") == fold, score) for fold, score in scores_by_fold.items()]
    return coalesce(*cases, lit(None).cast("double"))
