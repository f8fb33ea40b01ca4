"""Sum NumPy statistics over all rows of a DataFrame."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

FAN_IN = 16

# Collect up to this many partial sums directly, as they don't justify another aggregation stage.
MAX_COLLECTED = 3

PACKED = "_packed_batch"


@contextmanager
def packed(rows: DataFrame, n_partitions: int | None = None) -> Iterator[DataFrame]:
    """Cache rows as compressed Arrow batches for repeated ``sum_statistics`` calls, and unpersist on exit.

    Spark converts arrays to Arrow element by element, which can take longer than computing the statistics.
    If ``n_partitions`` is set, the batches are repartitioned to that count regardless of the input layout.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()])], [PACKED])

    serialized = rows.mapInArrow(serialize_batches, f"{PACKED} binary")
    if n_partitions:
        serialized = serialized.repartition(n_partitions)
    # Make the plan unique: identical plans share a cache entry, so one job could unpersist it for the others.
    serialized = serialized.filter(lit(uuid.uuid4().hex).isNotNull()).persist()
    try:
        yield serialized
    finally:
        serialized.unpersist()


def sum_statistics(
    rows: DataFrame,
    statistics: Callable[[pa.RecordBatch], np.ndarray],
    n_partitions: int,
) -> np.ndarray:
    """Sum ``statistics(batch)``, a fixed-length 1-D array, over the Arrow batches of ``rows``.

    Each task emits one partial sum. These are tree-reduced until at most ``MAX_COLLECTED`` remain
    to collect, regardless of ``n_partitions``. ``rows`` may be the output of ``packed``.
    """

    def sum_packed(packed_batch: pa.RecordBatch) -> np.ndarray:
        batches = (
            batch
            for payload in packed_batch[PACKED]
            for batch in pa.ipc.open_stream(payload.as_buffer())
        )
        return sum(statistics(batch) for batch in batches if batch.num_rows)

    def make_reducer(batch_fn: Callable[[pa.RecordBatch], np.ndarray]):
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(batch_fn(batch) for batch in batches if batch.num_rows)
            if np.ndim(total):
                yield pa.record_batch(
                    [pa.array([total.astype(np.float64).tobytes()])], ["total"]
                )

        return sum_partition

    def merge_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.frombuffer(total) for total in batch["total"].to_pylist())

    partial_sums = rows.mapInArrow(
        make_reducer(sum_packed if rows.columns == [PACKED] else statistics),
        "total binary",
    )
    while n_partitions > MAX_COLLECTED:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            make_reducer(merge_partial_sums), "total binary"
        )
    return sum(np.frombuffer(row.total) for row in partial_sums.collect())
