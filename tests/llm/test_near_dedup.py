"""Tests for HyperMinHash sketches against theory and near-duplicate groups against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from secondsale.llm import hyperminhash as hmh
from secondsale.llm import near_dedup, queries
from secondsale.llm.arrays import lengths_to_offsets
from secondsale.llm.components import connected_components
from secondsale.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from secondsale.llm.sql import NEAR_DUPLICATES
from secondsale.sources.literal import literal_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm import plainly
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    random_text,
)


def sketch_pairs(n_pairs: int, n_shared: int, n_own: int) -> np.ndarray:
    hashes = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_own), np.uint64
    )
    hash_sets = np.sort(
        np.stack([hashes[:, : n_shared + n_own], hashes[:, n_own:]], axis=1)
    )
    return hmh.compute_sketches(
        hash_sets.ravel(), lengths_to_offsets([n_shared + n_own] * 2 * n_pairs)
    )


@pytest.mark.parametrize("n_words", [1, 2, 5])
def test_one_hash_per_distinct_shingle(n_words):
    texts = [*EDGE_CASE_TEXTS, "A b a B a b", "b a", "É é", "a\x00 a"]
    hashes, offsets = hmh.hash_shingles(pa.array(texts), n_words)
    shingle_sets = [plainly.shingles(text, n_words) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets)) and len(
        set(hashes)
    ) == len(set().union(*shingle_sets))


def test_register_encodes_leading_zeros_and_mantissa_of_bucket_minimum():
    min_hash = 3 << 56 | 0b0001_0000000101_11 << 40
    registers = hmh.compute_sketches(
        np.array([min_hash, min_hash + (1 << 55)], np.uint64), np.array([0, 2])
    )
    assert registers[0, 3] == (3 + 1) << 10 | 0b101 and np.count_nonzero(registers) == 1


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketch_pairs(100, 0, 5000)
    collisions = (registers[::2, None] == registers[1::2]).sum(axis=2).mean()
    assert hmh.expected_collisions(5000, np.array([5000]))[0] == pytest.approx(
        collisions, rel=0.15
    )


@pytest.mark.parametrize("n_own", [1, 5, 200])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(n_own):
    registers = sketch_pairs(1000, 8 * n_own, n_own)
    set_size = 9 * n_own
    band_keys = hmh.compute_band_keys(registers, hmh.registers_per_band(0.8))
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all() and not (
        band_keys[:-2] == band_keys[2:]
    ).any()
    results = [
        hmh.estimate_jaccard(a, set_size, b[None], np.array([set_size]))
        for a, b in zip(registers[::2], registers[1::2])
    ]
    estimates, n_buckets = np.hstack(results)
    assert hmh.may_reach_threshold(
        estimates, n_buckets, 0.8
    ).all() and estimates.mean() == pytest.approx(0.8, abs=0.005)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 200)],
        (900, 900),
    ]
    expected = [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in [*range(101, 200), 500]
    ]
    assert_rows(
        connected_components(literal_table(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("folder_name", ["odd_corpus", "small_market"])
def test_groups_match_reference_sql(spark, request, folder_name):
    data_dir = request.getfixturevalue(folder_name)
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), data_dir, NEAR_DUPLICATES
    )


def test_groups_match_brute_force_for_similarities_near_threshold(spark, as_if_large):
    rng = random.Random(6)
    texts = [random_text(rng, 100)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts[:25]), rng.randint(3, 8)))
    texts += ["a b c d e", "a b c d e f", "a b c d", "A B C D"]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = plainly.near_duplicate_groups(docs, 2)
    assert 20 < sum(row[3] for row in expected) < 120
    assert_rows(
        near_duplicate_groups(
            literal_table(spark, docs, TEXT_SCHEMA), 2, block_shingles=5_000
        ),
        expected,
    )


def test_large_component_members_are_assigned_to_one_tile_each(spark):
    groups = spark.range(3000).selectExpr(
        "7L AS group",
        "id AS doc_id",
        "0L AS n_shingles",
        "least(id, 2) AS component",
        "id < 2 AS is_probe",
    )
    tiles = near_dedup._build_tiles(
        groups, 100 * near_dedup.MEMBER_OVERHEAD_SHINGLES
    ).toPandas()
    assert (
        tiles[tiles.doc_id >= 2].doc_id.is_unique
        and tiles.groupby("target_block").size().max() < 150
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text_a = "the same few words in a row"
    text_b = "quite different words"
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs = literal_table(
        spark,
        [(*row, "a", "b") for row in rows],
        f"{TEXT_SCHEMA}, kept string, row string",
    )
    expected = [(1, 3, 1, True)] * 2 + [
        (2, 3, 1, False),
        (2, 1, 1, False),
        (3, 1, 1, False),
        (None, 3, None, True),
    ]
    assert_rows(
        near_duplicate_groups(docs),
        expected + [(doc_id, 0, doc_id, True) for doc_id in (4, 5, 6)],
    )
    assert_rows(
        drop_near_duplicates(docs), [(*row, "a", "b") for row in [rows[0], *rows[5:]]]
    )
