"""Byte-level BPE encoding and decoding implemented as Spark expressions.

To encode a word, candidate merges for its bytes are looked up in a literal rank map and applied in
rank order with ``aggregate``. Decoding looks up each id in a literal array and concatenates the
token bytes.

Applying merges is expensive, so words are deduplicated across the corpus. The most frequent repeated
words, up to a size limit, are encoded once and broadcast as a lookup table. The remaining rare words
are encoded inline, so neither texts nor token ids are ever shuffled.
"""

import base64
import json
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    crc32,
    flatten,
    floor,
    from_json,
    get,
    least,
    lit,
    log2,
    make_valid_utf8,
    replace,
    sequence,
    sort_array,
    split,
    substr,
    transform,
    when,
    zip_with,
)

from secondsale.llm.arrays import lengths_to_offsets, hash_slices
from secondsale.llm.batches import (
    iter_chunks,
    to_list_array,
    map_texts,
    to_bytes_and_offsets,
)
from secondsale.llm.columns import let, pack_columns, text_or_empty, unpack_columns
from secondsale.llm.fragments import byte_level_words
from secondsale.llm.shipping import ship_package
from secondsale.sources.scratch import materialize

# Spark map lookups are linear scans, so the rank map is split into this many buckets by the key's CRC.
RANK_BUCKETS = 1 << 14
# The maximum token length is stored per CRC of a prefix of this many bytes, which avoids half of all lookups.
PREFIX_BYTES, PREFIX_SLOTS = 4, 1 << 16
# Maximum total size of the words in the broadcast table, which also holds at most one id per byte.
MAX_TABLE_BYTES = 12 << 20


class ByteBpe:
    """A BPE vocabulary loaded from a ``.tiktoken`` rank file and exposed as column expressions."""

    def __init__(self, ranks_path: str) -> None:
        lines = (
            line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
        )
        self._ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self.pieces = [b""] * (max(self._ranks.values()) + 1)
        for piece, rank in self._ranks.items():
            self.pieces[rank] = piece
        buckets = [{} for _ in range(RANK_BUCKETS)]
        max_key_lengths = [2 * (PREFIX_BYTES - 1)] * PREFIX_SLOTS
        for piece, rank in self._ranks.items():
            key = piece.hex().upper()
            buckets[zlib.crc32(key.encode()) % RANK_BUCKETS][key] = rank
            slot = zlib.crc32(key[: 2 * PREFIX_BYTES].encode()) % PREFIX_SLOTS
            max_key_lengths[slot] = max(max_key_lengths[slot], len(key))
        self._widest_key = _literal(max_key_lengths, "array<int>")
        self._rank_map = _literal(buckets, "array<map<string,int>>").cast(
            "array<map<binary,int>>"
        )
        merge_pairs = [
            "".join(f",{token_id} " for token_id in self._halves(piece))
            for piece in self.pieces
        ]
        self._merged_from = _literal(merge_pairs, "array<string>")

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty binary word as an array of token ids.

        The rank map is keyed by hex-encoded bytes. During merging, the word is serialised as
        ``",id ,id "`` so that ``replace`` applies a merge to every occurrence, from left to right.
        """

        def lookup_rank(key: Column) -> Column:
            return self._rank_map[crc32(key).bitwiseAND(RANK_BUCKETS - 1)][key]

        def format_token(token: Column) -> Column:
            return concat(lit(","), token.cast("string"), lit(" "))

        def get_substring_ranks(hex_word: Column) -> Column:
            """For each byte offset, return the ranks of the substrings starting there, shortest first."""

            def get_ranks_at(start: Column) -> Column:
                slot = crc32(hex_word.substr(start, lit(2 * PREFIX_BYTES))).bitwiseAND(
                    PREFIX_SLOTS - 1
                )
                lengths = sequence(
                    two,
                    least(F.length(hex_word) - start + 1, self._widest_key[slot]),
                    two,
                )
                return transform(
                    lengths, lambda length: lookup_rank(hex_word.substr(start, length))
                )

            return transform(sequence(lit(1), F.length(hex_word), two), get_ranks_at)

        def apply_merges(ranks: Column) -> Column:
            return aggregate(
                sort_array(
                    array_distinct(
                        F.filter(flatten(ranks), lambda rank: rank >= min_merge_rank)
                    )
                ),
                format_token(
                    array_join(
                        transform(
                            ranks, lambda start_ranks: start_ranks[0].cast("string")
                        ),
                        " ,",
                    )
                ),
                lambda tokens, merge_rank: replace(
                    tokens, self._merged_from[merge_rank], format_token(merge_rank)
                ),
                lambda tokens: split(substr(tokens, two), ",").cast("array<int>"),
            )

        two = lit(2)
        min_merge_rank = min(
            (rank for piece, rank in self._ranks.items() if len(piece) > 1), default=0
        )
        return let(let(F.hex(word).cast("binary"), get_substring_ranks), apply_merges)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes, skipping null and out-of-vocabulary ids."""
        return concat_token_bytes(ids, self.pieces)

    def _halves(self, piece: bytes) -> list[int]:
        """Return the ids of the two tokens that merge into ``piece`` once all lower-rank merges are applied."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        rank = self._ranks.get(piece)
        while len(parts) > 2:
            min_rank, i = min(
                (self._ranks.get(a + b, rank), i)
                for i, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            if min_rank >= rank:
                raise ValueError(
                    f"The ranks are no list of merges: {piece!r} is not made of two earlier tokens"
                )
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self._ranks[part] for part in parts]


def concat_token_bytes(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate ``pieces[id]`` for each id into a single binary value."""
    # array_join only accepts strings, but Spark casts between binary and string without validating the bytes.
    table = _literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    return array_join(transform(ids, lambda token_id: get(table, token_id)), "").cast(
        "binary"
    )


def encode(
    docs: DataFrame,
    vocabulary: ByteBpe,
    text: str = "text",
    output: str = "token_ids",
    max_table_bytes: int = MAX_TABLE_BYTES,
) -> DataFrame:
    """Add a column with the token ids of each full text, matching ``tiktoken`` without special tokens.

    Null or empty texts produce no ids. Every row is encoded independently, including duplicates. Other
    columns are preserved, but an existing ``output`` column is replaced. ``max_table_bytes`` only affects
    whether a word is looked up in the broadcast table or encoded inline, never its ids.
    """
    ship_package(docs.sparkSession)
    valid_text = make_valid_utf8(text_or_empty(text))
    frequent_words = _get_frequent_words(
        docs.select(valid_text.alias("text")), max_table_bytes
    )
    encoded_words = frequent_words.select(
        "word", vocabulary.encode_word(col("word")).alias("ids")
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        _WordTable(encoded_words.toArrow())
    )
    parts = map_texts(
        valid_text, lambda texts: broadcast_table.value.look_up(texts), _WordTable.PARTS
    )

    def append_rare_word_ids(run: Column, word: Column) -> Column:
        return when(word.isNull(), array(run)).otherwise(
            array(run, vocabulary.encode_word(word))
        )

    ids = flatten(
        flatten(zip_with("parts.runs", "parts.rare_words", append_rare_word_ids))
    )
    return unpack_columns(
        pack_columns(docs, parts=parts).select("row", ids.alias("ids")),
        {output: col("ids")},
    )


def _get_frequent_words(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Return the most frequent repeated words in the corpus, up to a total size of ``max_bytes``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = [
                pa.table({"word": words.distinct, "n": np.bincount(words.codes)})
                for words in map(byte_level_words, iter_chunks(batch["text"]))
            ]
            totals = (
                pa.concat_tables(chunk_counts)
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from totals.rename_columns(["word", "n"]).to_batches()

    counts = (
        texts.mapInArrow(count_words, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # Eight frequency tiers per doubling of the count gives at most 512 tiers.
    repeated = materialize(
        counts.filter("n > 1").select("word", floor(8 * log2("n")).alias("tier"))
    )
    sizes = dict(repeated.groupBy("tier").agg(F.sum(F.length("word"))).collect())
    tiers = [
        tier
        for tier in sizes
        if sum(size for other, size in sizes.items() if other >= tier) <= max_bytes
    ]
    frequent_words = repeated.filter(col("tier").isin(tiers))
    # If the encoding plan contained a shuffle, Spark would print it again at every stage, including its literals.
    return materialize(
        frequent_words.repartition(texts.sparkSession.sparkContext.defaultParallelism)
    )


class _WordTable:
    """An Arrow-backed lookup table of encoded words. Matches are found by hash and verified by comparing bytes."""

    PARTS = "struct<runs: array<array<int>>, rare_words: array<binary>>"

    def __init__(self, encoded_words: pa.Table) -> None:
        self._folded = encoded_words

    @cached_property
    def _index(self) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Hashes, words and token ids, sorted by hash. Built once per worker."""
        # The empty word never occurs in a text. It sorts first and serves as the sentinel for rare words.
        table = pa.concat_tables(
            [pa.table([[b""], [[]]], schema=self._folded.schema), self._folded]
        )
        hashes = np.concatenate(
            [self._hash(batch["word"]) for batch in table.to_batches(1 << 16)]
        )
        order = np.argsort(hashes, kind="stable")
        return hashes[order], *(
            column.take(order).combine_chunks() for column in table.columns
        )

    def look_up(self, texts: pa.Array) -> pa.Array:
        """Return each text's rare words (lookup misses) and the runs of known ids before, between and after them."""
        words, (hashes, known_words, known_ids) = byte_level_words(texts), self._index
        candidate_idx = np.searchsorted(hashes, self._hash(words.distinct)) % len(
            hashes
        )
        is_known = pc.equal(known_words.take(candidate_idx), words.distinct).to_numpy(
            zero_copy_only=False
        )
        ids_per_word = known_ids.take(candidate_idx * is_known).take(words.codes)
        rare_idx = np.flatnonzero(~is_known[words.codes])
        rare_offsets = np.searchsorted(rare_idx, words.bounds)
        run_offsets = ids_per_word.offsets.to_numpy()[
            np.sort(np.concatenate([words.bounds, rare_idx]))
        ]
        runs = to_list_array(
            to_list_array(ids_per_word.values, run_offsets),
            lengths_to_offsets(np.diff(rare_offsets) + 1),
        )
        rare_words = to_list_array(
            words.distinct.take(words.codes[rare_idx]), rare_offsets
        )
        return pa.StructArray.from_arrays([runs, rare_words], ["runs", "rare_words"])

    @staticmethod
    def _hash(words: pa.Array) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(words)
        return hash_slices(data, offsets[:-1], offsets[1:])


def _literal(value: list, data_type: str) -> Column:
    """Build an array literal as one constant-folded plan node. ``F.lit`` would create one node per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
