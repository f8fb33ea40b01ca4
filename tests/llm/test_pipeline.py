"""Tests for each corpus pipeline stage on the previous stage's output, and for all jobs on empty tables."""

import random

import numpy as np
import pytest

import corpus_pipeline
from secondsale.llm import queries
from secondsale.session import map_concurrently
from secondsale.sources.folder import Folder
from secondsale.sources.literal import literal_table
from tests.llm import plainly
from tests.llm.corpora import apply_random_edits, random_text, write_corpus

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, confidence string"

_RNG = random.Random(10)
CLEAN_TEXTS = {
    doc_id: random_text(_RNG, 200, ("en", "de", "fr")[doc_id % 3])
    for doc_id in range(30)
}
CLEAN_TEXTS[30] = random_text(_RNG, 20_000)
FOOTER, OPENING, ANONYMOUS = (random_text(_RNG, n_words) for n_words in (8, 150, 40))


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    texts = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id < 15 else text)
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    texts += [
        (100, None),
        (101, ""),
        (102, "1234 5678"),
        (103, FOOTER),
        (20, CLEAN_TEXTS[20]),
        (None, ANONYMOUS),
    ]
    texts += [
        (104, CLEAN_TEXTS[18]),
        (105, apply_random_edits(_RNG, CLEAN_TEXTS[21], 1)),
        (106, f"{OPENING} #{CLEAN_TEXTS[24][:400]}#"),
    ]
    labels = {doc_id: ("en", "de", "fr")[doc_id % 3] for doc_id in CLEAN_TEXTS}
    rows = [
        (
            doc_id,
            text,
            labels.get(doc_id),
            doc_id and f"site{doc_id}" or None,
            None,
            "a",
            "b",
        )
        for doc_id, text in texts
    ]
    docs = literal_table(spark, rows, DOCUMENT_SCHEMA)
    folder = Folder(spark, str(tmp_path_factory.mktemp("run")))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = folder.save(name, stage(spark, docs, folder.path))
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        results[name] = docs.collect()
    return results


def texts_by_id(rows) -> dict:
    return {row.doc_id: row.text for row in rows}


def test_language_id_drops_only_undetermined_documents(outputs):
    assert texts_by_id(outputs["language_id"]).keys() == {
        *CLEAN_TEXTS,
        None,
        103,
        104,
        105,
        106,
    }
    assert {
        row.lang for row in outputs["language_id"] if row.doc_id in (None, 104)
    } == {"en"}


def test_line_dedup_removes_footer_and_drops_footer_only_document(outputs):
    texts = texts_by_id(outputs["line_dedup"])
    assert (
        texts.keys() == {*CLEAN_TEXTS, None, 104, 105, 106}
        and CLEAN_TEXTS.items() <= texts.items()
    )
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])


def test_near_dedup_keeps_one_row_per_group(outputs):
    assert texts_by_id(outputs["near_dedup"]).keys() == {*CLEAN_TEXTS, None, 106}
    assert len(outputs["near_dedup"]) == len(CLEAN_TEXTS) + 2


def test_suffix_dedup_keeps_only_first_occurrence_of_passage(outputs):
    assert texts_by_id(outputs["suffix_dedup"]) == CLEAN_TEXTS | {
        None: ANONYMOUS,
        106: f"{OPENING} ##",
    }
    assert {(row.row, row.confidence) for row in outputs["suffix_dedup"]} == {
        ("a", "b")
    }


def test_packed_tokens_match_cleaned_texts(outputs):
    for doc_id, text in texts_by_id(outputs["suffix_dedup"]).items():
        pieces = sorted(
            (row.piece, row.token_ids)
            for row in outputs["packing"]
            if row.doc_id == doc_id
        )
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4")
        assert ids.tolist() == plainly.reference_token_ids(
            text, corpus_pipeline.END_OF_DOCUMENT
        )


def test_all_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    jobs = [
        corpus_pipeline.run,
        queries.near_duplicates,
        queries.byte_bpe_round_trip,
        queries.best_fit_packing,
        queries.repeated_passages,
        queries.wavelet_token_store,
        queries.exact_top_k,
        queries.graph_neighbours,
        queries.language_id,
        queries.token_counts,
        queries.line_dedup,
    ]
    empty_corpus = write_corpus(tmp_path)
    assert map_concurrently(
        spark, lambda job: job(spark, empty_corpus).collect(), jobs
    ) == [[]] * len(jobs)
