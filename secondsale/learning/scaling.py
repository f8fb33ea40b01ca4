"""Feature scaling by the population standard deviation. MLlib's scaler uses the sample standard deviation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, posexplode, stddev_pop

from secondsale.functions.vectors import feature_array, model_value
from secondsale.schema import FEATURES
from secondsale.sources.folder import Folder


@dataclass(frozen=True)
class Scaler:
    """Standardizes features by their training mean and standard deviation, treating missing values as 0.

    A constant feature gets its exact value as the mean and a standard deviation of 1.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame, names: Sequence[str] = FEATURES) -> Scaler:
        stats = (
            features.select(posexplode(feature_array(names)).alias("slot", "value"))
            .groupBy("slot")
            .agg(avg("value"), stddev_pop("value"), F.min("value"), F.max("value"))
        )
        means = dict.fromkeys(names, 0.0)
        stddevs = dict.fromkeys(names, 1.0)
        for slot, mean, stddev, min_value, max_value in stats.collect():
            fitted_stats = (
                _round_stats(mean, stddev)
                if min_value < max_value
                else (min_value, 1.0)
            )
            means[names[slot]], stddevs[names[slot]] = fitted_stats
        return cls(means, stddevs)

    @classmethod
    def load(cls, folder: Folder) -> Scaler:
        return cls(**folder.require_record("scaler"))

    def save(self, folder: Folder) -> None:
        folder.write_record("scaler", asdict(self))

    def scaled(self, name: str) -> Column:
        return (model_value(name) - self.means[name]) / self.deviations[name]

    def transform(self, features: DataFrame) -> DataFrame:
        return features.withColumns({name: self.scaled(name) for name in self.means})


def _round_stats(mean: float, stddev: float) -> tuple[float, float]:
    """Round off digits that depend on summation order and could push a value across a tree's split threshold."""
    digits = 11 - math.floor(math.log10(stddev))
    return round(mean, digits), round(stddev, digits)
