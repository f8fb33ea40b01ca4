"""Tests for boilerplate line removal by distinct site count, which must be exact at the threshold."""

import pytest

from secondsale.llm import queries
from secondsale.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from secondsale.llm.sql import DOCUMENTS_WITHOUT_BOILERPLATE
from secondsale.sources.literal import literal_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import TEXT_SCHEMA


@pytest.mark.parametrize("folder_name", ["odd_corpus", "medium_market"])
def test_cleaned_documents_match_reference_sql(spark, request, folder_name):
    data_dir = request.getfixturevalue(folder_name)
    cleaned = queries.line_dedup(spark, data_dir)
    assert_matches_sql(cleaned, data_dir, DOCUMENTS_WITHOUT_BOILERPLATE)
    assert not cleaned.where("n_lines_removed > 0").isEmpty()


def test_site_counts_are_exact_within_sketch_error_of_threshold(spark, as_if_large):
    site_counts = [5, *range(980, 1020), 3000]
    rows = [
        (n_sites, f"on {n_sites} sites", f"{n_sites}-{site}.example")
        for n_sites in site_counts
        for site in range(n_sites)
    ]
    docs = literal_table(spark, rows + rows[:500], f"{TEXT_SCHEMA}, source string")
    boilerplate = find_boilerplate_lines(
        docs, min_sites=1000, log_registers=7
    ).toPandas()
    assert sorted(boilerplate.n_sites[boilerplate.is_exact]) == list(range(1000, 1020))
    assert boilerplate.n_sites[~boilerplate.is_exact].tolist() == [
        pytest.approx(3000, rel=0.3)
    ]


def test_handles_blank_lines_same_site_repeats_and_edge_case_rows(spark, as_if_large):
    cases = [
        (1, "a", "Notice\n\nfirst\n Notice\r", "\nfirst", 2),
        (1, "b", "second\n\nNotice", "second\n", 1),
        (None, None, "Notice\nrefrain", "refrain", 1),
        *[(2, "c", "refrain\nrefrain\nNotice", "refrain\nrefrain", 1)] * 3,
        (3, "d", "Notice", "", 1),
        (4, "e", "", "", 0),
        (5, "f", None, None, 0),
        (6, "g", "own\nNotice\n" * 50_000, "own\n" * 50_000, 50_000),
    ]
    schema = "doc_id long, source string, text string, removed string, n_lines_removed string"
    cleaned = remove_boilerplate(
        literal_table(spark, [(*case[:3], "x", "y") for case in cases], schema),
        min_sites=2,
    )
    assert_rows(
        cleaned,
        [
            (doc_id, site, text, "x", n_removed)
            for doc_id, site, _, text, n_removed in cases
        ],
    )


def test_keep_originals_retains_article_in_lowest_id_and_removes_all_footers(
    spark, as_if_large
):
    article = "The first paragraph of a story.\nAnd its second."
    footer = "All rights reserved."
    unique_text = "Own words " * 3
    texts = {
        0: f"{unique_text}\n{footer}",
        1: f"{article}\n{footer}",
        2: article,
        3: f"{article}\nA reply.",
        4: footer,
    }
    rows = [
        (doc_id, text, f"site{doc_id}", "a")
        for doc_id, text in (texts | {5: None, None: article}).items()
    ]
    docs = literal_table(
        spark,
        rows + rows[:2] * 2,
        "doc_id long, text string, source string, stays string",
    )
    expected_texts = {
        0: unique_text,
        1: article,
        2: "",
        3: "A reply.",
        4: "",
        5: None,
        None: "",
    }
    expected = [
        (doc_id, expected_texts[doc_id], *rest)
        for doc_id, _, *rest in rows + rows[:2] * 2
    ]
    assert_rows(
        remove_boilerplate(docs, min_sites=3, count=None, keep_originals=True), expected
    )
