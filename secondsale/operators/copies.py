"""Collapse duplicate rows into one row with a count, and expand them again after processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

COPIES_PER_CHUNK = 10_000


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``copies`` count, so duplicates cannot cause skew downstream."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def explode_copies(
    rows: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts into chunks across tasks.

    ``keys`` identify the rows and determine their partitioning and sort order, regardless of input order.
    """
    chunk_starts = sequence(
        lit(0), col("copies") - 1, lit(COPIES_PER_CHUNK).cast("long")
    )
    chunk_size = least(col("copies") - col("_start"), lit(COPIES_PER_CHUNK)).cast("int")
    chunk_keys = [*keys, "_start"]
    return (
        rows.withColumn("_start", explode(chunk_starts))
        .repartition(*([n_partitions, *chunk_keys] if n_partitions else chunk_keys))
        .sortWithinPartitions(*chunk_keys)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop("copies", "_start", "_copy")
    )
