"""Transfer text between Spark and NumPy in chunks of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from secondsale.llm.arrays import lengths_to_offsets, is_run_start
from secondsale.llm.shipping import ship_package

# Intermediate arrays use tens of bytes per input byte. Texts are never split, so a long text can exceed this size.
CHUNK_BYTES = 1 << 20


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per row."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of roughly ``chunk_bytes`` bytes without splitting individual texts."""
    starts = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[
        :-1
    ]
    boundaries = [*np.flatnonzero(is_run_start(starts // chunk_bytes)), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def map_texts(
    text: Column,
    chunk_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``chunk_fn`` to chunks of a text column in an Arrow UDF, producing one result per text."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(chunk_fn, iter_chunks(texts, chunk_bytes))

    ship_package(SparkSession.active())
    return arrow_udf(evaluate, return_type)(text.cast("string"))


def iter_key_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per key from a partition sorted by integer keys. The caller must limit the group size."""
    group_batches, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        boundaries = [*np.flatnonzero(is_run_start(*key_columns)), batch.num_rows]
        for start, end in zip(boundaries, boundaries[1:]):
            key = [column[start] for column in key_columns]
            if group_batches and key != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch[start:end])
            current_key = key
    if group_batches:
        yield pa.Table.from_batches(group_batches)
