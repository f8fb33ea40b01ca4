"""Weighted mode aggregation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, when


def weighted_mode(
    rows: DataFrame, key_col: str, weight_col: str, output_names: Mapping[str, str]
) -> DataFrame:
    """Return one row per key with the weighted mode of each column, computed independently.

    ``output_names`` maps input columns, which must share a type, to output column names. Nulls are
    ignored, ties resolve to the smallest value, and the mode is null if all values are null.
    """
    value_weights = (
        rows.select(
            key_col,
            weight_col,
            posexplode(array(*output_names)).alias("ballot", "choice"),
        )
        .groupBy(key_col, "ballot", "choice")
        .agg(F.sum(weight_col).alias("votes"))
    )
    sort_key = when(
        col("choice").isNotNull(), struct((-col("votes")).alias("lead"), "choice")
    )
    mode_exprs = [
        F.min(when(col("ballot") == col_idx, sort_key))["choice"].alias(name)
        for col_idx, name in enumerate(output_names.values())
    ]
    return value_weights.groupBy(key_col).agg(*mode_exprs)
