"""Expressions for representing features as model input vectors and in long format."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, col, expr, lit, zip_with

from secondsale.schema import FEATURES


def model_value(feature: str) -> Column:
    """Cast a feature to double for model input, replacing nulls with 0."""
    return expr(f"coalesce(cast(`{feature}` AS DOUBLE), 0D)")


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    return array(*map(model_value, features))


def feature_name(features: Sequence[str] = FEATURES) -> Column:
    """Look up the feature name for the index in the ``slot`` column."""
    return lit(list(features))[col("slot")].alias("feature")


def dot(left: Column | str, right: Column | str) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: str, right: str) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
