"""Tests for sequence packing: validity, efficiency against sequential best-fit decreasing, and iteration count."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from secondsale.llm import packing, queries
from secondsale.llm.corpus import tokenizer_file
from secondsale.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    min_new_sequences,
    pack_best_fit,
)
from secondsale.llm.token_ids import TokenEncoder
from secondsale.sources.literal import literal_table
from tests.comparing import assert_rows
from tests.llm import plainly
from tests.llm.corpora import TEXT_SCHEMA, read_texts

PIECE_SCHEMA = "doc_id long, piece int, length long"


def count_valid_sequences(placements: pd.DataFrame, capacity: int) -> int:
    placements = placements.sort_values(["sequence_id", "offset"])
    end_offsets = placements.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == placements.offset + placements.length
    ).all() and end_offsets.max() <= capacity
    return placements.sequence_id.nunique()


@pytest.mark.parametrize("folder_name", ["odd_corpus", "small_market"])
def test_packs_all_tokens_and_splits_only_long_documents(spark, request, folder_name):
    data_dir = request.getfixturevalue(folder_name)
    expected = []
    for doc_id, text in read_texts(data_dir):
        ids = plainly.reference_token_ids(text, 1)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(plainly.packed(piece_tokens)),
                )
            )
    placements = queries.best_fit_packing(spark, data_dir).toPandas()
    assert_rows(placements.iloc[:, :5].itertuples(index=False), expected)
    assert count_valid_sequences(placements, 4096) <= plainly.best_fit_decreasing(
        placements.length, 4096
    )


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param([1] * 3000, id="all tiny"),
        pytest.param([342] * 1000, id="just over a third"),
        pytest.param([1000] * 5 + [999, 1], id="full"),
        pytest.param(
            [random.Random(seed).randint(1, 1000) for seed in range(3000)], id="uniform"
        ),
        pytest.param(
            [
                min(1000, 1 + int(random.Random(seed).lognormvariate(5, 1)))
                for seed in range(3000)
            ],
            id="skewed",
        ),
    ],
)
def test_matches_sequential_best_fit_efficiency_in_few_sweeps(
    spark, as_if_large, monkeypatch, lengths
):
    sweep_calls, original_sweep = [], packing._sweep
    monkeypatch.setattr(
        packing,
        "_sweep",
        lambda offers: sweep_calls.append(offers) or original_sweep(offers),
    )
    pieces = literal_table(
        spark,
        [(index, 0, length) for index, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    placements = pack_best_fit(pieces, 1000).toPandas()
    assert (
        sorted(placements.doc_id) == list(range(len(lengths)))
        and len(sweep_calls) <= 10
    )
    assert count_valid_sequences(
        placements, 1000
    ) <= 1.002 * plainly.best_fit_decreasing(lengths, 1000)


def test_assigns_each_piece_to_smallest_gap_that_fits(spark):
    pieces = literal_table(
        spark,
        [(length, 0, length) for length in (60, 70, 80, 39, 29, 19)],
        PIECE_SCHEMA,
    )
    lengths_by_sequence = (
        pack_best_fit(pieces, 100)
        .toPandas()
        .groupby("sequence_id")
        .length.agg(frozenset)
    )
    assert set(lengths_by_sequence) == {
        frozenset(pair) for pair in ((60, 39), (70, 29), (80, 19))
    }


def test_tie_breaking_is_independent_of_input_partitioning(spark):
    pieces = literal_table(
        spark, [(index, 0, 3 + index % 2 * 4) for index in range(40)], PIECE_SCHEMA
    )
    assert_rows(
        pack_best_fit(pieces.coalesce(1), 10), pack_best_fit(pieces.repartition(5), 10)
    )


def test_invalid_lengths_are_unassigned_and_extra_columns_pass_through(spark):
    rows = [(None, None, length, "a", "b") for length in (5, 5, None, 0, 11)]
    placements = pack_best_fit(
        literal_table(spark, rows, f"{PIECE_SCHEMA}, size string, offset string"), 10
    )
    expected = [
        (5, 0, 0),
        (5, 5, 0),
        (None, None, None),
        (0, None, None),
        (11, None, None),
    ]
    assert_rows(
        placements,
        [(None, None, length, "a", *placement) for length, *placement in expected],
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = [
        (1, "a b c d e f g"),
        (1, "a b c d e f g"),
        (None, "a b c"),
        (3, None),
        (4, "x y"),
    ]
    encoder = TokenEncoder(tokenizer_file(queries.WORD_TOKENIZER), end_id=1)
    placements = pack_best_fit(
        split_into_pieces(literal_table(spark, docs, TEXT_SCHEMA), encoder, 4), 4
    )
    long_ids, full_ids, empty_ids, short_ids = (
        plainly.reference_token_ids(text, 1) for _, text in docs[1:]
    )
    expected = [([1], [0], long_ids[:4]), ([1], [0], long_ids[4:])] * 2 + [
        ([None], [0], full_ids),
        ([4, 3], [0, 3], short_ids + empty_ids),
    ]
    sequences = assemble_sequences(placements).drop("sequence_id")
    assert_rows(sequences, [(*row[:2], plainly.packed(row[2])) for row in expected])


@pytest.mark.parametrize(
    "pieces, gaps, missing",
    [
        ([4, 4, 4], [], 2),
        ([1] * 21, [], 3),
        ([6, 6], [5, 5, 5], 2),
        ([3, 3, 3], [7, 3], 0),
    ],
)
def test_min_new_sequences_returns_lower_bound(pieces, gaps, missing):
    assert (
        min_new_sequences(
            *(np.bincount(sizes, minlength=11) for sizes in (pieces, gaps))
        )
        == missing
    )
