"""Tests for language identification: held-out accuracy and the weighting of text, markup and URL signals."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, trim, xxhash64

from secondsale.llm import queries
from secondsale.llm.corpus import Corpus
from secondsale.llm.language_id import (
    LanguageModel,
    extract_declared_language,
    identify_languages,
    extract_visible_text,
)
from secondsale.sources.literal import literal_table
from tests.comparing import assert_rows
from tests.llm.corpora import random_text

# A synthetic word that is equally frequent in both test languages, so it carries no language signal.
NEUTRAL = "kiwi"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Fit a model on two languages with symmetric statistics, one a letter substitution of the other."""
    english = random_text(random.Random(1), 3000).replace("i", "e").replace("w", "t")
    german = english.translate(str.maketrans("thenr", "bcfjm"))
    neutral = f" {NEUTRAL}" * 99
    rows = [
        (english + neutral, "en"),
        (german + neutral, "de"),
        ("x", None),
        (None, "fr"),
    ]
    return LanguageModel.fit(literal_table(spark, rows, "text string, lang string"))


def languages(spark, model, rows) -> list[str]:
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    docs = literal_table(
        spark, indexed_rows, "id int, text string, url string, tag string"
    )
    return [
        row.language
        for row in sorted(
            identify_languages(docs, model, address="url", declared="tag").collect()
        )
    ]


def test_accuracy_on_held_out_documents(spark, medium_market):
    docs = Corpus(spark, medium_market).documents
    is_training = pmod(xxhash64("text"), lit(2)) == 0
    predictions = identify_languages(
        docs.where(~is_training), LanguageModel.fit(docs.where(is_training))
    ).toPandas()
    assert (predictions.language == predictions.lang).mean() > 0.98


def test_assigns_language_to_every_document_and_page(spark, small_market):
    corpus = Corpus(spark, small_market)
    predictions = queries.language_id(spark, small_market).toPandas()
    pages = predictions.merge(
        corpus.pages.select(
            "page_id", extract_declared_language(col("html")).alias("lang")
        ).toPandas()
    )
    documents = predictions.merge(corpus.documents.toPandas())
    assert (
        len(predictions)
        == len(pages) + len(documents)
        == corpus.pages.count() + corpus.documents.count()
    )
    assert all((pdf.language == pdf.lang).mean() > 0.98 for pdf in (pages, documents))


def test_declared_language_and_tld_only_decide_ambiguous_text(spark, model):
    english = random_text(random.Random(2), 50)
    rows = [
        (NEUTRAL, None, "EN-gb"),
        (NEUTRAL, None, "de"),
        (NEUTRAL, "https://u:p@a.example.UK:80/x.de", None),
    ]
    rows += [
        (NEUTRAL, "http://b.example.at/", "xx"),
        (NEUTRAL, "c.example.de", "en"),
        (english, "d.example.de", "de"),
    ]
    assert languages(spark, model, rows) == ["en", "de", "en", "de", "en", "en"]


def test_ambiguous_text_falls_back_to_host_then_domain_then_tld(
    spark, as_if_large, model
):
    english = random_text(random.Random(3), 50)
    german = english.translate(str.maketrans("thenr", "bcfjm"))
    unambiguous = (
        [(german, "www.a.test")] * 200
        + [(english, "en.a.test")] * 30
        + [(english, "b.test")] * 500
    )
    unambiguous += [(german, "c.example")] * 40
    ambiguous = [
        (NEUTRAL, host)
        for host in (
            "en.a.test",
            "new.a.test",
            "new.test",
            "new.example",
            "new.invalid",
        )
    ]
    assert languages(spark, model, [(*row, None) for row in ambiguous + unambiguous])[
        :5
    ] == ["en", "de", "en", "de", "en"]


def test_unknown_language_is_undetermined_regardless_of_declared_language(spark, model):
    texts = [None, "", "12 + 34 = 46", "漢字かな交じり文" * 3, "zzzqqq vvvxxx pppzzz"]
    assert (
        languages(spark, model, [(text, "a.example.de", "de") for text in texts * 2])
        == ["und"] * 10
    )


def test_tie_selects_first_language_and_overwrites_existing_output_columns(spark):
    tied_model = LanguageModel(["aa", "bb"], np.ones((2, 1 << 16), np.float32))
    docs = literal_table(
        spark,
        [("word " * 300_000, "x", "y")],
        "text string, language string, host string",
    )
    assert_rows(
        identify_languages(docs, tied_model, address=None, min_confidence=0.4).drop(
            "text"
        ),
        [("aa", "y", 0.5)],
    )


def test_training_sample_is_bounded_per_language(spark):
    rows = [(letter * 9, "en") for letter in "abcdefgh"] + [("xyz", "de")]
    model = LanguageModel.fit(
        literal_table(spark, rows, "text string, lang string"), "text", "lang", 2, 1
    )
    assert model.languages == ["en"] and np.count_nonzero(model.log_odds > 0) == 2 * 3


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = [
        "<HTML data-lang='xx' LANG = 'pt-BR'><script>a='</p>'</script><p>one&nbsp;two<!-- <b>no</b> --></p>",
        "<html><p lang=fr>1 < 2<style>unclosed",
        "<html xml:lang=de>advert<article>eins<nav>menu</nav></article>advert",
        None,
    ]
    html = col("html")
    pages_df = literal_table(spark, [(page,) for page in pages], "html string")
    result = pages_df.select(
        extract_declared_language(html), trim(extract_visible_text(html))
    )
    assert_rows(
        result, [("pt-BR", "one two"), (None, "1 < 2"), ("de", "eins"), (None, None)]
    )
