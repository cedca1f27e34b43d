"""Tests for language identification from text, HTML markup and URL."""

import pytest
from pyspark.sql import functions as F

from ordersieve.llm import queries
from ordersieve.llm.language_id import (
    drop_unidentified,
    identify_languages,
    extract_page_evidence,
)
from ordersieve.llm.language_model import train_language_model
from ordersieve.sources.tables import create_literal_df, read_table
from tests.compare import assert_same_rows

# Two synthetic languages that have one word in common.
ENGLISH = "the thing"
GERMAN = "der dinge"
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{ENGLISH} {EITHER}", "en"),
        (f"{GERMAN} {EITHER}", "de"),
        (None, "de"),
        ("zzz", None),
        ("qqq", ""),
    ]
    return train_language_model(
        create_literal_df(spark, rows, "text string, lang string")
    )


def test_each_signal_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    background_rows = [
        *(
            (GERMAN, host, None)
            for host in ("a.de", "b.de", "news.big.com", "x.haus.com")
            for _ in range(40)
        ),
        *(
            (ENGLISH, host, None)
            for host in ("www.big.com", "c.com", "d.com")
            for _ in range(100)
        ),
    ]
    cases = {
        "nothing but the corpus": (EITHER, None, None, "en"),
        "declaration": (EITHER, None, "de", "de"),
        "unknown declaration": (EITHER, "", "xx", "en"),
        "suffix": (EITHER, "new.de", None, "de"),
        "domain": (EITHER, "new.haus.com", None, "de"),
        "host": (EITHER, "news.big.com", None, "de"),
        "sister host": (EITHER, "www.big.com", None, "en"),
        "clear text": (f"{ENGLISH} " * 5, "a.de", "de", "en"),
    }
    rows = [
        *((None, *row) for row in background_rows),
        *((name, *case[:3]) for name, case in cases.items()),
    ]
    evidence = create_literal_df(
        spark, rows, "name string, text string, host string, declared string"
    )
    predictions = identify_languages(evidence, model, ["name"]).where(
        "name IS NOT NULL"
    )
    assert dict(predictions.select("name", "language").collect()) == {
        name: case[3] for name, case in cases.items()
    }


def test_unreliable_declared_language_is_downweighted(spark, model, no_broadcast):
    rows = [
        *[(0, GERMAN, "hot", "en")] * 200,
        *[(0, ENGLISH, "hot", None)] * 200,
        (1, EITHER, "hot", "en"),
    ]
    evidence = create_literal_df(
        spark, rows, "number long, text string, host string, declared string"
    )
    assert (
        identify_languages(evidence, model, ["number"])
        .where("number = 1")
        .first()
        .language
        == "de"
    )


def test_breaks_ties_alphabetically_without_other_evidence(spark, model):
    evidence = create_literal_df(
        spark,
        [(1, EITHER, None, None)],
        "id long, text string, host string, declared string",
    )
    prediction = identify_languages(evidence, model, ["id"], min_confidence=0.6).first()
    assert (prediction.language, prediction.confidence, prediction.kept) == (
        "de",
        pytest.approx(0.5),
        False,
    )


def test_drops_texts_with_unknown_language(spark, model):
    valid_rows = [
        (1, ENGLISH, "web"),
        (1, ENGLISH, "web"),
        (None, GERMAN, None),
        (2, f"{GERMAN} " * 100_000, ""),
    ]
    unidentified_rows = [
        (3, None, "web"),
        (4, "", "web"),
        (5, "12 + 30 … !", "web"),
        (6, "совсем другой язык", "web"),
    ]
    conflicting_columns = dict.fromkeys(
        ("kept", "host", "language", "votes"), F.lit("mine")
    )
    documents = create_literal_df(
        spark, valid_rows + unidentified_rows, "doc_id long, text string, source string"
    ).withColumns(conflicting_columns)
    assert_same_rows(
        drop_unidentified(documents, model),
        [(*row, *["mine"] * 4) for row in valid_rows],
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    rows = [
        (1, ENGLISH, None, "web"),
        (2, GERMAN, None, None),
        (3, "12", None, "web"),
        (4, None, None, "web"),
    ]
    documents = create_literal_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    assert_same_rows(
        drop_unidentified(documents, train_language_model(documents)), rows[:2]
    )


def test_extracts_visible_text_host_and_declared_language(spark):
    rows = [
        (
            1,
            "https://WWW.Shop.example/x",
            "<HTML class=a LANG='DE-at'><script>x='</p>'</script>a<!-- b -->&amp;c < d",
        ),
        (2, None, None),
        (3, "no address", '<html data-lang="fr" lang="english">e<style>never closed'),
    ]
    evidence = extract_page_evidence(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )
    assert_same_rows(
        evidence.withColumn("text", F.replace("text", F.lit(" "))),
        [(1, "ac<d", "www.shop.example", "de"), (2, None, "", None), (3, "e", "", "")],
    )


def test_query_accuracy_on_held_out_documents_and_pages(spark, sample_dir):
    predictions = queries.corpus_languages(spark, sample_dir)
    documents, pages = (
        read_table(spark, sample_dir, name) for name in ("documents", "pages")
    )
    assert predictions.count() == documents.count() + pages.count()
    held_out = predictions.where(queries.is_held_out("doc_id")).join(
        documents, "doc_id"
    )
    labelled_pages = predictions.join(
        extract_page_evidence(pages).withColumnRenamed("declared", "lang"), "page_id"
    )
    for labelled in (held_out, labelled_pages):
        assert (
            labelled.selectExpr("avg(int(kept AND language = lang))").first()[0] > 0.96
        )
