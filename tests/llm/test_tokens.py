"""Tests for pre-tokenization, encoding, decoding and token counting against the reference tokenizer libraries."""

import base64
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from secondsale.llm import byte_bpe, queries, token_ids
from secondsale.llm.corpus import tokenizer_file
from secondsale.llm.fragments import byte_level_words
from secondsale.llm.token_counts import TokenCounter, count_tokens
from secondsale.llm.token_ids import TokenEncoder
from secondsale.sources.literal import literal_table
from tests.comparing import assert_rows, get_physical_plan
from tests.llm import plainly
from tests.llm.corpora import EDGE_CASE_TEXTS, TEXT_SCHEMA, random_text, read_texts

EDGE_CASE_CHARS = "'stremvld A9.,;_ \n\r\t\u00a0\u2003é\u0301漢▁\x01"
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(EDGE_CASE_CHARS, k=seed % 40))
    for seed in range(400)
]


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=5))
def test_byte_level_words_match_pre_tokenizer_regex(texts):
    words = byte_level_words(pa.array(texts))
    words_per_text = np.split(
        words.distinct.take(words.codes).cast(pa.string()).to_numpy(False),
        words.bounds[1:-1],
    )
    assert list(map(list, words_per_text)) == [
        regex.findall(plainly.PRE_TOKEN_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize("folder_name", ["odd_corpus", "small_market"])
def test_bpe_round_trip_matches_reference_ids_and_original_bytes(
    spark, request, folder_name
):
    data_dir = request.getfixturevalue(folder_name)
    expected = []
    for doc_id, text in read_texts(data_dir):
        ids = plainly.rank_encoding(queries.BYTE_RANKS).encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(plainly.packed(ids)).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize("max_table_bytes", [0, 60])
def test_bpe_token_ids_are_independent_of_max_table_bytes(
    spark, as_if_large, max_table_bytes
):
    ranks_file = "byte_bpe_50k.tiktoken"
    rows = [
        (None, text, "a", "b")
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *FUZZ_TEXTS, "x" * 50_000]
    ]
    docs = literal_table(spark, rows, f"{TEXT_SCHEMA}, parts string, token_ids string")
    encoded = byte_bpe.encode(
        docs,
        byte_bpe.ByteBpe(tokenizer_file(ranks_file)),
        max_table_bytes=max_table_bytes,
    )
    assert_rows(
        encoded,
        [
            (*row[:3], plainly.rank_encoding(ranks_file).encode_ordinary(row[1] or ""))
            for row in rows
        ],
    )
    assert "Exchange" not in get_physical_plan(encoded)


def test_decoding_keeps_partial_characters_and_skips_unknown_ids(spark):
    encoding = plainly.rank_encoding(queries.BYTE_RANKS)
    ids = [encoding.encode_single_token(token) for token in (b"\xe6", b"\xff", b" the")]
    ids_df = literal_table(
        spark, [(ids,), ([-1, None, 10**6],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(
        byte_bpe.ByteBpe(tokenizer_file(queries.BYTE_RANKS)).decode(col("ids"))
    )
    assert_rows(decoded, [(b"\xe6\xff the",), (b"",), (None,)])


def test_rejects_ranks_that_are_not_valid_bpe_merges(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    (tmp_path / "ranks").write_bytes(
        b"\n".join(b"%b %d" % (base64.b64encode(t), r) for r, t in enumerate(tokens))
    )
    with pytest.raises(ValueError, match="no list of merges"):
        byte_bpe.ByteBpe(str(tmp_path / "ranks"))


@pytest.mark.parametrize("folder_name", ["odd_corpus", "small_market"])
def test_token_counts_match_sentencepiece(spark, request, pieces, folder_name):
    data_dir = request.getfixturevalue(folder_name)
    counts = [
        (doc_id, len(text.encode()), len(pieces.encode(text)))
        for doc_id, text in read_texts(data_dir)
    ]
    assert_rows(
        queries.token_counts(spark, data_dir), [(*row, row[2] > 4096) for row in counts]
    )


def test_counts_tokens_for_every_row_regardless_of_other_columns(
    spark, as_if_large, pieces
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *FUZZ_TEXTS]
    docs = literal_table(
        spark,
        [(None, text, "old") for text in texts],
        f"{TEXT_SCHEMA}, n_tokens string",
    )
    counts_df = count_tokens(docs, tokenizer_file(queries.PIECE_MODEL))
    assert_rows(
        counts_df, [(None, text, len(pieces.encode(text or ""))) for text in texts]
    )


def test_whole_tokens_encode_to_single_id(pieces):
    whole_tokens = (
        TokenCounter.prove(tokenizer_file(queries.PIECE_MODEL))
        .whole_tokens.cast(pa.string())
        .to_pylist()
    )
    words = [token[1:] for token in whole_tokens if token[0] == " " and token[1:]]
    assert len(words) > 10_000 and {len(ids) for ids in pieces.encode(words)} == {1}
    assert "<s>" not in whole_tokens and "<0x0A>" not in whole_tokens


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_ids_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(token_ids, "MAX_CACHED_WORDS", 50)
    encoder = TokenEncoder(tokenizer_file(name), end_id=7)
    rng = random.Random(3)
    without_separator = [text.replace("\x01", "") for text in FUZZ_TEXTS]
    for texts in (
        EDGE_CASE_TEXTS,
        FUZZ_TEXTS,
        without_separator,
        [None],
        [random_text(rng, 500, "fr")],
        EDGE_CASE_TEXTS,
    ):
        ids, offsets = encoder(pa.array(texts, pa.string()))
        expected = [plainly.reference_token_ids(text, 7, name) for text in texts]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected
