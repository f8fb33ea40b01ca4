"""Tests for suffix sorting against Python's built-in sort and repeated spans against a sliding-window reference."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from secondsale.llm import queries
from secondsale.llm.suffix_dedup import find_repeats, remove_repeats
from secondsale.llm.suffix_sort import deep_shallow_sort
from secondsale.sources.literal import literal_table
from tests.comparing import assert_rows, get_physical_plan
from tests.llm import plainly
from tests.llm.corpora import TEXT_SCHEMA, apply_random_edits, random_text, read_texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 9, b"a" * 20]), max_size=40
    ).map(b"".join),
    st.integers(1, 45),
    st.sampled_from([8, 16]),
)
def test_suffixes_are_sorted_stably_by_bucket_and_bytes(data, depth, shallow_bytes):
    starts = np.arange(max(0, len(data) - depth))
    buckets = starts % 3 // 2
    keys = [
        (bucket, data[start : start + depth + bucket])
        for start, bucket in zip(starts, buckets)
    ]
    array = np.frombuffer(data, np.uint8)
    order, equals_predecessor = deep_shallow_sort(
        array, starts, starts + depth + buckets, buckets, shallow_bytes
    )
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert equals_predecessor.tolist() == [
        i > 0 and keys[order[i]] == keys[order[i - 1]] for i in range(len(keys))
    ]


@pytest.mark.parametrize("folder_name", ["odd_corpus", "small_market"])
def test_removes_exactly_the_bytes_in_repeated_spans(spark, request, folder_name):
    docs = read_texts(request.getfixturevalue(folder_name))
    expected = []
    for (doc_id, text), spans in zip(docs, plainly.repeated_spans(docs, 100).values()):
        cleaned_bytes = bytearray(raw_bytes := text.encode())
        for start, end in reversed(spans):
            del cleaned_bytes[start:end]
        expected.append(
            (
                doc_id,
                len(raw_bytes),
                len(raw_bytes) - len(cleaned_bytes),
                len(spans),
                sha256(cleaned_bytes).hexdigest(),
            )
        )
    assert_rows(
        queries.repeated_passages(spark, request.getfixturevalue(folder_name)), expected
    )


@pytest.mark.parametrize("min_bytes", [9, 100])
def test_spans_are_exact_when_hot_buckets_span_many_batches(
    spark, as_if_large, folder, min_bytes
):
    rng = random.Random(7)
    passage = random_text(rng, 30, "fr")
    article = random_text(rng, 400, "de")
    snippet = random_text(rng, 40)[:100]
    texts = [
        f"{random_text(rng, index % 9)}{passage[index % 50 :]}{random_text(rng, index % 7)}"
        for index in range(200)
    ]
    texts += [apply_random_edits(rng, article, n_edits) for n_edits in (0, 0, 1, 3, 20)]
    texts += [
        snippet,
        snippet[:99],
        f"<{snippet}>",
        f"<{snippet[:99]}>",
        snippet[:50],
        snippet[50:],
        "z" * 100,
        "y" * 101,
        "qrs" * 35,
    ]
    texts += ["".join(rng.choices("01", [30, 1], k=3000)), "k" * 140_000]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    repeats_df = find_repeats(
        folder.save("docs", literal_table(spark, docs, TEXT_SCHEMA)), min_bytes
    )
    spans = {row.doc_id: list(map(tuple, row.repeats)) for row in repeats_df.collect()}
    assert spans == plainly.repeated_spans(docs, min_bytes)
    assert get_physical_plan(repeats_df).count("ReusedExchange [row") == 2


def test_cleaned_texts_are_valid_utf8_and_edge_case_rows_pass_through(spark):
    passage = random_text(random.Random(8), 40)
    rows = [(1, f"é{passage}é"), (1, f"é{passage}é"), (2, f"a©{passage}è!")]
    rows += [(None, passage), (3, None), (4, ""), (5, passage)]
    docs = literal_table(
        spark,
        [(*row, "a", "b") for row in rows],
        f"{TEXT_SCHEMA}, repeats string, id string",
    )
    rows[2], rows[6] = (2, "a!"), (5, "")
    assert_rows(remove_repeats(docs), [(*row, "a", "b") for row in rows])


def test_removes_shared_passage_from_only_one_of_two_texts_with_same_id(spark):
    passage = random_text(random.Random(9), 40)
    cleaned = remove_repeats(
        literal_table(spark, [(1, f"1{passage}"), (1, f"2{passage}")], TEXT_SCHEMA)
    )
    assert sorted(len(row.text) for row in cleaned.collect()) == [1, 1 + len(passage)]
