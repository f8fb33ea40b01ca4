"""Window operations for groups that are too large for a single task.

A window partitioned by label or by model sends a large fraction of all rows through one task.
These operators split the rows into balanced range partitions, process each separately, and
propagate state across partitions using one summary row per partition and group.

Sort order is always ascending. For descending order, sort by a negated column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
)

from secondsale.functions.actions import sum_columns
from secondsale.sources.scratch import materialize


def _range_partition(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition rows and add the partition id. Boundaries are sampled, so materialise to keep them stable."""
    return materialize(
        rows.repartitionByRange(*columns).withColumn("_slice", spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<col>`` and the group total ``total_<col>`` for each value column.

    Rows must be unique on ``group_by`` and ``order_by`` combined. Aggregating ties first also prevents
    a frequent value from skewing one partition.
    """
    partitioned = _range_partition(rows, [*group_by, *order_by])
    keys = ["_slice", *group_by]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*sum_columns(value_cols))
        .select(
            struct(*keys).alias("_part"),
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"running_{name}"
                )
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("_part", struct(*keys))
        .join(offsets, "_part")
        .withColumns(
            {
                f"running_{name}": col(f"running_{name}")
                + F.sum(name).over(running_window)
                for name in value_cols
            }
        )
        .drop("_slice", "_part")
    )


def assign_ntiles(
    row_counts: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    n_blocks: int,
) -> DataFrame:
    """Split each ordered group into consecutive blocks, like ``ntile`` but numbered from 0.

    ``row_counts`` must be unique on ``group_by`` and ``order_by``. Each row represents ``copies`` duplicates
    that are ranked individually, so it is returned once per ``block`` it spans, with its count in that block.
    """
    end = col("running_copies")
    start = end - col("copies")

    def get_block_start(block: Column) -> Column:
        size = expr(f"total_copies div {n_blocks}")
        remainder = col("total_copies") % n_blocks
        return block * size + least(block, remainder)

    block = col("block")
    overlap = least(end, get_block_start(block + 1)) - greatest(
        start, get_block_start(block)
    )
    return (
        with_running_totals(row_counts, group_by, order_by, ["copies"])
        .withColumn("block", explode(lit(list(range(n_blocks)))))
        .withColumn("copies", overlap)
        .select(*row_counts.columns, "block")
        .filter(col("copies") > 0)
    )


def with_next_value(
    rows: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the next greater value of ``value_col`` within each group, or null for the group's last row.

    Rows must be unique on ``group_by`` and ``value_col`` combined.
    """
    partitioned = _range_partition(rows, [*group_by, value_col])
    keys = ["_slice", *group_by]
    next_partition_starts = (
        partitioned.groupBy(*keys)
        .agg(F.min(value_col).alias("_first"))
        .select(
            struct(*keys).alias("_part"),
            lead("_first")
            .over(Window.partitionBy(*group_by).orderBy("_slice"))
            .alias("_next_first"),
        )
    )
    next_in_partition = lead(value_col).over(
        Window.partitionBy("_part").orderBy(value_col)
    )
    return (
        partitioned.withColumn("_part", struct(*keys))
        .join(next_partition_starts, "_part")
        .select(
            *rows.columns, coalesce(next_in_partition, "_next_first").alias(output_col)
        )
    )


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based row number in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps only its
    local top ``k`` rows per group before the shuffle, so no task receives an entire skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= k)
