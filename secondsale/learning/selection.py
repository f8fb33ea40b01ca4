"""Chi-squared feature selection that treats feature values as frequencies.

MLlib's chi-squared selector treats every distinct value as a separate category, which is a
different test and fails on high-cardinality features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    desc_nulls_last,
    lit,
    posexplode,
    row_number,
    when,
)

from secondsale.functions.vectors import feature_name, model_value
from secondsale.learning.folds import FOLDS, NO_FOLD, expand_to_training_folds
from secondsale.schema import FEATURES
from secondsale.sources.folder import Folder
from secondsale.sources.literal import literal_table

N_SELECTED = 23


def compute_chi2_scores(
    features: DataFrame, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Score and rank features by how far their per-label sums deviate from those expected from the label frequencies.

    Returns ``slot``, ``feature``, ``sum_label_0``, ``sum_label_1``, ``chi2`` and ``chi2_rank``. A
    feature that sums to 0 has a null score and ranks last. Ties are broken by descending slot.
    """
    totals = _aggregate_label_totals(
        features.withColumns({"fold": lit(NO_FOLD), "copies": lit(1)}), names
    )
    return _rank_by_chi2(totals, [NO_FOLD], names).drop("fold")


def select_features_by_fold(
    features: DataFrame, k: int = N_SELECTED, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the feature selection for each fold's training rows alongside the selection for the full dataset.

    ``features`` must include ``fold`` and ``copies``. All six selections are computed in a single pass.
    """
    folds = (*FOLDS, NO_FOLD)
    selected = col("chi2_rank") <= k
    selected_overall = bool_or(selected & (col("fold") == NO_FOLD)).over(
        Window.partitionBy("slot")
    )
    return (
        _rank_by_chi2(
            expand_to_training_folds(_aggregate_label_totals(features, names), folds),
            folds,
            names,
        )
        .select(
            "fold",
            "slot",
            "feature",
            "chi2",
            selected.alias("selected"),
            selected_overall.alias("selected_overall"),
        )
        .filter(col("fold") != NO_FOLD)
    )


def _aggregate_label_totals(features: DataFrame, names: Sequence[str]) -> DataFrame:
    row_weight = col("copies")
    feature_sums = array(*[F.sum(model_value(name) * row_weight) for name in names])
    return features.groupBy("fold", "label").agg(
        F.sum(row_weight).alias("n_rows"), feature_sums.alias("amounts")
    )


def _rank_by_chi2(
    totals: DataFrame, folds: Sequence[int], names: Sequence[str]
) -> DataFrame:
    # Pad with zero totals so that every fold and feature appears in the result, even for empty folds.
    zeros = literal_table(
        totals.sparkSession,
        [(fold, 0, 0, [0.0] * len(names)) for fold in folds],
        totals.schema,
    )
    label_sums = (
        totals.unionByName(zeros)
        .select(
            "fold", "label", "n_rows", posexplode("amounts").alias("slot", "amount")
        )
        .groupBy("fold", "slot")
        .agg(
            *[
                F.sum(when(col("label") == label, col(column)).otherwise(0)).alias(
                    f"{prefix}_label_{label}"
                )
                for column, prefix in (("amount", "sum"), ("n_rows", "rows"))
                for label in (0, 1)
            ]
        )
    )
    total = col("sum_label_0") + col("sum_label_1")
    n_rows = col("rows_label_0") + col("rows_label_1")

    def compute_chi2_term(label: int) -> Column:
        label_count = col(f"rows_label_{label}")
        expected = total * label_count / n_rows
        term = (col(f"sum_label_{label}") - expected) ** 2 / expected
        return when((label_count > 0) & (label_count < n_rows), term).otherwise(0.0)

    rank_window = Window.partitionBy("fold").orderBy(
        desc_nulls_last("chi2"), desc("slot")
    )
    return label_sums.select(
        "fold",
        "slot",
        feature_name(names),
        "sum_label_0",
        "sum_label_1",
        when(total != 0, compute_chi2_term(0) + compute_chi2_term(1)).alias("chi2"),
    ).withColumn("chi2_rank", row_number().over(rank_window))


@dataclass(frozen=True)
class Selector:
    """Selects the features used by the models. ``kept`` lists their names in slot order."""

    kept: tuple[str, ...]

    @classmethod
    def from_scores(cls, scores: DataFrame, k: int = N_SELECTED) -> Selector:
        top_features = (
            scores.filter(col("chi2_rank") <= k).select("slot", "feature").collect()
        )
        return cls(tuple(row.feature for row in sorted(top_features)))

    @classmethod
    def fit(cls, features: DataFrame, k: int = N_SELECTED) -> Selector:
        return cls.from_scores(compute_chi2_scores(features), k)

    @classmethod
    def load(cls, folder: Folder) -> Selector:
        return cls(tuple(folder.require_record("selector")["kept"]))

    def save(self, folder: Folder) -> None:
        folder.write_record("selector", {"kept": self.kept})

    @property
    def slots(self) -> list[int]:
        return [FEATURES.index(name) for name in self.kept]

    def transform(self, features: DataFrame) -> DataFrame:
        return features.drop(*[name for name in FEATURES if name not in self.kept])
