"""Tests for converting rows to Arrow once and caching them across multiple passes."""

import numpy as np

from secondsale.operators.partition_sums import packed, sum_statistics


def test_packed_reads_source_once_and_unpersists_on_exit(spark):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    def compute_statistics(batch) -> np.ndarray:
        return np.array([len(batch), batch["values"].flatten().to_numpy().sum()])

    source_df = (
        spark.range(50_000, numPartitions=4)
        .filter("id < 30000")
        .selectExpr("array(id, 1) AS values")
    )
    df = source_df.mapInArrow(count_rows, "values array<long>")
    with packed(df) as packed_df:
        with packed(df):
            pass
        for _ in range(3):
            assert sum_statistics(packed_df, compute_statistics, 4).tolist() == [
                30_000,
                sum(range(30_001)),
            ]
    assert n_rows_read.value == 30_000 and not packed_df.storageLevel.useMemory
