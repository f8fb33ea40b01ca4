"""Store a tokenised corpus as wavelet matrices, one compressed file per shard.

The tokens of all documents are concatenated into one stream, in ascending order of document id. Documents
never span shards. Each shard is a single-row, Zstandard-compressed Parquet file, so Spark's output
committer handles the write on any file system and a failed task leaves no partial output:

======================  ==============================================================================
``part``                Range partition of document ids (one per task) that the shard belongs to
``part_offset``         Token offset of the shard within its partition
``n_tokens``            Number of tokens in the shard
``doc_ids, lengths``    Ordered document ids and their token counts
``alphabet, planes``    Serialised wavelet matrix
======================  ==============================================================================

``manifest.json`` is written last and records each partition's start offset in the stream.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from secondsale.llm.arrays import lengths_to_offsets
from secondsale.llm.batches import to_binary_array, iter_chunks, to_list_array
from secondsale.llm.columns import text_or_empty
from secondsale.llm.shipping import ship_package
from secondsale.llm.token_ids import TokenEncoder
from secondsale.llm.wavelet import WaveletMatrix
from secondsale.sources.folder import Folder

SHARD_TOKENS = 2 << 20
SHARD_SCHEMA = (
    "part int, part_offset long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " alphabet array<long>, planes binary"
)
_LOOKUP_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        doc_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        offsets = positions - self.bounds[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets,
        }


@dataclass(frozen=True)
class TokenStore:
    folder: Folder

    def write(
        self,
        docs: DataFrame,
        encoder: TokenEncoder,
        doc_id: str = "doc_id",
        text: str = "text",
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenise each row's full text and write it to shards of about ``shard_tokens`` tokens.

        The folder must not already contain a store. Null or empty text is stored as just the end token.
        Duplicate rows are preserved. Rows with the same id are ordered by text hash, and null ids sort
        last. Other columns are ignored, and empty input produces an empty store.
        """
        ship_package(docs.sparkSession)
        rows = docs.select(
            col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
        )
        sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
        sorted_docs = (
            # Including the input partition id lets range partitioning split duplicates of a single row.
            rows.withColumn("origin", spark_partition_id())
            .repartitionByRange(*sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
            .select(spark_partition_id().alias("part"), "doc_id", "text")
        )
        shards = sorted_docs.mapInArrow(
            lambda batches: _build_shards(batches, encoder, shard_tokens), SHARD_SCHEMA
        )
        shards.write.option("maxRecordsPerFile", 1).parquet(
            (self.folder / "shards").path, compression="zstd"
        )

        part_sizes = dict(self._shards().groupBy("part").sum("n_tokens").collect())
        part_starts = lengths_to_offsets(
            [part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)]
        )
        self.folder.write_record("manifest", {"part_starts": part_starts.tolist()})
        return self

    @property
    def n_tokens(self) -> int:
        return self._part_starts()[-1]

    def documents(self) -> DataFrame:
        """Return each document's ``start`` in the stream and its ``token_ids`` as little-endian 32-bit integers."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "token_ids": to_binary_array(shard.tokens.decode(), shard.bounds),
            }

        return self._map(
            self._shards(),
            decode_documents,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Look up the token at each distinct in-range position, reading only the matching partitions."""
        requested = np.unique(np.asarray(positions, np.int64))
        parts = np.unique(
            np.searchsorted(self._part_starts(), requested, side="right") - 1
        )

        def lookup_tokens(shard: _Shard) -> Iterator[dict]:
            offsets = (
                requested[
                    (requested >= shard.start)
                    & (requested < shard.start + shard.tokens.length)
                ]
                - shard.start
            )
            yield shard.locate(offsets) | {"token": shard.tokens.access(offsets)}

        shards = self._shards().filter(col("part").isin(parts.tolist()))
        return self._map(
            shards, lookup_tokens, "position long, doc_id long, offset long, token long"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count occurrences of the given tokens using only rank queries. An empty store returns no rows."""
        requested = np.unique(np.asarray(tokens, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {
                "token": requested,
                "n": np.fromiter(map(shard.tokens.count, requested), np.int64),
            }

        return (
            self._map(self._shards(), count_tokens, "token long, n long")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Find each stream ``position`` of a token, with its document id and ``offset``, using select queries."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            ranks = np.arange(shard.tokens.count(token))
            for start in ranks[::_LOOKUP_BATCH_SIZE]:
                yield shard.locate(
                    shard.tokens.select(
                        token, ranks[start : start + _LOOKUP_BATCH_SIZE]
                    )
                )

        return self._map(
            self._shards(), find_occurrences, "position long, doc_id long, offset long"
        )

    def _shards(self) -> DataFrame:
        return self.folder.spark.read.schema(SHARD_SCHEMA).parquet(
            (self.folder / "shards").path
        )

    def _part_starts(self) -> list[int]:
        return self.folder.require_record("manifest")["part_starts"]

    def _map(
        self,
        shards: DataFrame,
        shard_fn: Callable[[_Shard], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        ship_package(shards.sparkSession)
        part_starts = self._part_starts()

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, offset, n_tokens, doc_ids, lengths, alphabet, planes in zip(
                    *batch.columns
                ):
                    tokens = WaveletMatrix.from_bytes(
                        n_tokens.as_py(), alphabet.values.to_numpy(), planes.as_py()
                    )
                    start = part_starts[part.as_py()] + offset.as_py()
                    shard = _Shard(
                        start,
                        doc_ids.values,
                        lengths_to_offsets(lengths.values.to_numpy()),
                        tokens,
                    )
                    yield from map(pa.record_batch, shard_fn(shard))

        return shards.mapInArrow(map_partition, schema)


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_flushed, n_encoded = [], 0, 0
    for batch in batches:
        part, row_offset = batch["part"][:1], 0
        for texts in iter_chunks(batch["text"], shard_tokens):
            ids, bounds = encoder(texts)
            buffer.append(
                (
                    batch["doc_id"][row_offset : row_offset + len(texts)],
                    np.diff(bounds),
                    ids,
                )
            )
            row_offset = row_offset + len(texts)
            n_encoded = n_encoded + len(ids)
            if n_encoded - n_flushed >= shard_tokens:
                yield _build_shard_row(part, n_flushed, *zip(*buffer))
                buffer, n_flushed = [], n_encoded
    if buffer:
        yield _build_shard_row(part, n_flushed, *zip(*buffer))


def _build_shard_row(
    part: pa.Array,
    offset: int,
    doc_ids: Sequence[pa.Array],
    lengths: Sequence[np.ndarray],
    ids: Sequence[np.ndarray],
) -> pa.RecordBatch:
    tokens = WaveletMatrix.build(np.concatenate(ids))
    list_cols = {
        "doc_ids": pa.concat_arrays(doc_ids),
        "lengths": np.concatenate(lengths),
        "alphabet": tokens.alphabet,
    }
    return pa.record_batch(
        {"part": part, "part_offset": [offset], "n_tokens": [tokens.length]}
        | {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in list_cols.items()
        }
        | {"planes": [tokens.packed.tobytes()]}
    )
