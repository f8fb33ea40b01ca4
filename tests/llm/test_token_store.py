"""Tests for the wavelet matrix against a NumPy array and the token store against the reference tokenizer."""

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from secondsale.llm import queries
from secondsale.llm.corpus import tokenizer_file
from secondsale.llm.token_ids import TokenEncoder
from secondsale.llm.token_store import TokenStore
from secondsale.llm.wavelet import WaveletMatrix
from secondsale.sources.literal import literal_table
from tests.comparing import assert_rows
from tests.llm import plainly
from tests.llm.corpora import TEXT_SCHEMA, random_text, read_texts


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder(tokenizer_file(queries.WORD_TOKENIZER), end_id=2)


@pytest.mark.parametrize(
    "length, n_ids",
    [(1, 1), (64, 2), (512, 256), (513, 257), (1024, 3), (5000, 70_000)],
)
def test_access_rank_and_select_match_source_array(length, n_ids):
    ids = np.random.default_rng(length).integers(0, n_ids, length).astype(np.uint32)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(
        length, original.alphabet, original.packed.tobytes()
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {*ids[:20].tolist(), n_ids}:
        assert (
            matrix.select(token, np.arange(matrix.count(token))).tolist()
            == np.flatnonzero(ids == token).tolist()
        )


@pytest.mark.parametrize("folder_name", ["odd_corpus", "small_market"])
def test_documents_are_stored_in_id_order_and_match_reference_tokenizer(
    spark, request, as_if_large, folder_name
):
    data_dir = request.getfixturevalue(folder_name)
    expected = []
    start = 0
    for doc_id, text in read_texts(data_dir):
        ids = plainly.reference_token_ids(text, 2)
        expected.append((doc_id, start, len(ids), zlib.crc32(plainly.packed(ids))))
        start += len(ids)
    assert_rows(queries.wavelet_token_store(spark, data_dir), expected)


def test_token_lookup_counts_and_occurrences_across_shards(
    spark, as_if_large, encoder, folder
):
    rng = random.Random(4)
    docs = [(doc_id, random_text(rng, rng.randrange(80))) for doc_id in range(100)]
    stream = [
        (doc_id, *token)
        for doc_id, text in docs
        for token in enumerate(plainly.reference_token_ids(text, 2))
    ]
    store = TokenStore(folder).write(
        literal_table(spark, docs[::-1], TEXT_SCHEMA), encoder, shard_tokens=500
    )
    assert (
        store.n_tokens == len(stream)
        and len(list(Path(folder.path).rglob("*.parquet"))) > 6
    )

    positions = [0, 499, 500, 3001, len(stream) - 1]
    token = stream[7][2]
    assert_rows(
        store.tokens_at([*positions, 0, -1, len(stream)]),
        [(pos, *stream[pos]) for pos in positions],
    )
    occurrences = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token_id) in enumerate(stream)
        if token_id == token
    ]
    assert_rows(store.occurrences(token), occurrences)
    assert_rows(
        store.counts([token, 2, 49_999]),
        [(token, len(occurrences)), (2, 100), (49_999, 0)],
    )


def test_write_preserves_duplicate_rows_and_sorts_null_ids_last(
    spark, as_if_large, encoder, folder
):
    rows = [(None, "cat", "x"), (5, "dog", "x"), (5, "dog", "x"), (1, None, "x")]
    docs = literal_table(spark, rows, f"{TEXT_SCHEMA}, part string")
    dog_ids, cat_ids, empty_ids = (
        plainly.packed(plainly.reference_token_ids(text, 2))
        for text in ("dog", "cat", "")
    )
    stored_docs = TokenStore(folder).write(docs, encoder).documents()
    assert_rows(
        stored_docs,
        [
            (1, 0, 1, empty_ids),
            (5, 1, 2, dog_ids),
            (5, 3, 2, dog_ids),
            (None, 5, 2, cat_ids),
        ],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore(folder).write(docs, encoder)
