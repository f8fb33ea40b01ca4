"""Find groups of near-duplicate documents with HyperMinHash.

Documents with identical shingle sets are linked directly and reduced to one representative. Representatives
that share an LSH band of registers become candidate pairs. Candidates are filtered by their
collision-corrected Jaccard estimate, then verified against the full shingle sets.

The pairs in a bucket are never materialized. The first pass compares each member with the bucket's smallest
id (the pivot), which resolves a group of duplicates in linear time. The second pass compares members outside
the bucket's largest component with all its other members, so that no connection is lost. Both passes run on
tiles of bounded size, and each tile emits only edges that merge two components.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from secondsale.llm import hyperminhash as hmh
from secondsale.llm.arrays import lengths_to_offsets, mix64, row_sums
from secondsale.llm.batches import (
    to_binary_array,
    iter_key_groups,
    map_texts,
    to_bytes_and_offsets,
)
from secondsale.llm.columns import pack_columns, text_or_empty, unpack_columns
from secondsale.llm.components import connected_components
from secondsale.operators.joins import lookup_join, semi_join
from secondsale.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A tile is a pair of blocks. Block size is measured in shingles, plus a per-member overhead that also caps member count.
BLOCK_SHINGLES = 500_000
MEMBER_OVERHEAD_SHINGLES = 1_000

_SET_KEY = ["set_hash", "set_check"]
_TILE_KEY = ["group", "probe_block", "target_block"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` flag.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``threshold``,
    and groups are the connected components. There are no false positives, and a pair exactly at the
    threshold is missed with probability below 1 in 100,000.

    Null, empty or blank text has no shingles and matches nothing. Rows with the same id are treated as one
    document that can match on any of their texts. Rows with a null id are kept and get a null component.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    sketches = materialize(_sketch_texts(texts, shingle_words, with_sets=False))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        valid_sketches.groupBy(*_SET_KEY, "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), first("registers").alias("registers")
        )
    )
    exact_matches = lookup_join(
        valid_sketches,
        distinct_sets.select(*_SET_KEY, col("doc_id").alias("b")),
        _SET_KEY,
        "inner",
    )
    buckets = materialize(
        _find_candidate_buckets(distinct_sets, hmh.registers_per_band(threshold))
    )
    candidates = materialize(
        _sketch_texts(
            semi_join(texts, buckets, ["doc_id"]).distinct(),
            shingle_words,
            with_sets=True,
        )
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        return _find_verified_edges(
            _build_tiles(materialize(groups), block_shingles), candidates, threshold
        )

    components = connected_components(
        find_edges(_group_by_pivot(buckets)).union(exact_matches.select("doc_id", "b"))
    )
    second_pass_edges = materialize(
        find_edges(_find_unresolved_buckets(buckets, components))
    )
    if not second_pass_edges.isEmpty():
        components = connected_components(second_pass_edges.union(components))
    component_id = coalesce("component", "doc_id")
    return lookup_join(
        sketches, components.withColumnRenamed("node", "doc_id"), ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` with all their columns, deduplicated by id and text."""
    groups = near_duplicate_groups(docs, shingle_words, threshold, doc_id, text)
    duplicate_ids = materialize(groups.filter("NOT kept").select("doc_id"))
    rows = pack_columns(docs, doc_id=col(doc_id).cast("long"), text_hash=xxhash64(text))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy(lit(0))
    )
    return unpack_columns(
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("copy_no", row_number)
        .filter("copy_no = 1"),
        {},
    )


def _sketch_texts(texts: DataFrame, shingle_words: int, with_sets: bool) -> DataFrame:
    """Compute each text's shingle count and registers, plus either its full shingle set or a 128-bit hash of the set."""

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        hashes, offsets = hmh.hash_shingles(chunk, shingle_words)
        registers = to_binary_array(
            hmh.compute_sketches(hashes, offsets),
            hmh.N_BUCKETS * np.arange(len(offsets)),
        )
        fields = {"n_shingles": np.diff(offsets), "registers": registers}
        if with_sets:
            fields["shingles"] = to_binary_array(hashes, offsets)
        else:
            fields.update(
                zip(
                    _SET_KEY,
                    (
                        row_sums(arr, offsets).view(np.int64)
                        for arr in (hashes, mix64(hashes))
                    ),
                )
            )
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    set_schema = "shingles: binary" if with_sets else "set_hash: long, set_check: long"
    sketch = map_texts(
        col("text"),
        sketch_chunk,
        f"struct<n_shingles: long, registers: binary, {set_schema}>",
        256 << 10,
    )
    return texts.select("doc_id", sketch.alias("described")).select(
        "doc_id", "described.*"
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return to_bytes_and_offsets(column)[0].view(hmh.REGISTER).reshape(-1, hmh.N_BUCKETS)


def _find_candidate_buckets(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return the members of each LSH ``bucket`` that has multiple documents, with its smallest id as ``pivot``."""

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in hmh.compute_band_keys(
                _decode_registers(batch["registers"]), band_width
            ).T:
                yield pa.record_batch({"bucket": keys, "doc_id": batch["doc_id"]})

    bands = sketches.select("doc_id", "registers").mapInArrow(
        explode_bands, "bucket long, doc_id long"
    )
    id_ranges = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    candidates = lookup_join(
        bands, id_ranges.filter("pivot < last").drop("last"), ["bucket"], "inner"
    )
    return lookup_join(
        candidates,
        sketches.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")),
        ["doc_id"],
    )


def _group_by_pivot(buckets: DataFrame) -> DataFrame:
    """Merge buckets that share a pivot into one comparison group, with the pivot as its only probe."""
    return buckets.select(
        col("pivot").alias("group"),
        "doc_id",
        "n_shingles",
        col("doc_id").alias("component"),
        (col("doc_id") == col("pivot")).alias("is_probe"),
    ).distinct()


def _find_unresolved_buckets(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets whose non-pivot members span multiple components, and mark members outside the largest as probes."""
    members = lookup_join(
        buckets.filter("doc_id != pivot"),
        components.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
    ).select(
        col("bucket").alias("group"),
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component"),
    )
    unresolved = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    is_probe = col("component") != col("largest")
    return lookup_join(members, unresolved, ["group"], "inner").select(
        *members.columns, is_probe.alias("is_probe")
    )


def _build_tiles(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group into blocks, probes first, and pair each probe block with itself and all later blocks."""
    is_probe = col("is_probe")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(
                when(condition, col("n_shingles") + MEMBER_OVERHEAD_SHINGLES).otherwise(
                    0
                )
            )
            / block_shingles
        )

    block_counts = groups.groupBy("group").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("passive"),
    )
    n_probing = col("probing")
    n_passive = col("passive")
    id_hash = xxhash64("doc_id")
    partner_blocks = sequence(
        lit(0), when(is_probe, n_probing + n_passive).otherwise(n_probing) - 1
    )
    return (
        lookup_join(groups, block_counts, ["group"], "inner")
        .withColumn(
            "block",
            when(is_probe, pmod(id_hash, n_probing)).otherwise(
                n_probing + pmod(id_hash, n_passive)
            ),
        )
        .withColumn("partner", explode(partner_blocks))
        .withColumns(
            {
                "probe_block": least("block", "partner"),
                "target_block": greatest("block", "partner"),
            }
        )
        .select(*_TILE_KEY, "block", "doc_id", "component")
    )


def _find_verified_edges(
    tiles: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_key_groups(batches, _TILE_KEY):
            if edges := list(_find_tile_edges(tile, threshold)):
                yield pa.record_batch(list(np.array(edges).T), ["a", "b"])

    tiles_with_sets = lookup_join(
        tiles, candidates.filter("n_shingles > 0"), ["doc_id"], "inner"
    )
    return (
        tiles_with_sets.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "doc_id", "registers")
        .mapInArrow(verify_tiles, "a long, b long")
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> Iterator[tuple[int, int]]:
    """Yield edges that merge the tile's components, at most n - 1 for a tile with n members."""
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    block, sizes, component = (
        tile[name].to_numpy() for name in ("block", "n_shingles", "component")
    )
    registers = _decode_registers(tile["registers"].combine_chunks())
    sets = np.split(
        to_bytes_and_offsets(tile["shingles"].combine_chunks())[0].view(np.uint64),
        np.cumsum(sizes[:-1]),
    )
    is_target = block == tile["target_block"][0].as_py()
    for probe in np.flatnonzero(block == tile["probe_block"][0].as_py()):
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (component != component[probe]))
        estimates = hmh.estimate_jaccard(
            registers[probe], sizes[probe], registers[targets], sizes[targets]
        )
        targets = targets[hmh.may_reach_threshold(*estimates, threshold)]
        if not len(targets):
            continue
        probe_shingles = sets[probe]
        target_shingles = np.concatenate([sets[target] for target in targets])
        is_shared = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, target_shingles), mode="clip"
            )
            == target_shingles
        )
        n_shared = row_sums(is_shared, lengths_to_offsets(sizes[targets]), np.int64)
        is_match = min_jaccard.denominator * n_shared >= min_jaccard.numerator * (
            sizes[probe] + sizes[targets] - n_shared
        )
        matched_components = np.unique(component[targets[is_match]])
        yield from ((component[probe], other) for other in matched_components)
        component = np.where(
            np.isin(component, matched_components), component[probe], component
        )
