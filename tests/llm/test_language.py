"""Tests for language identification. All pages and URLs are synthetic."""

import pytest

from tests.llm.support import read_input_rows
from tests.support import data_dir, values
from varloom.llm import queries
from varloom.llm.language import (
    identify_languages,
    extract_page_features,
    train_text_model,
)

GERMAN = "der schnelle fuchs springt über den zaun"
ENGLISH = "the quick fox jumps over the wooden fence"


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.selectExpr("*", "'x' AS host", "'x' AS lang")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(GERMAN, "de"), (ENGLISH, "en"), (None, "en"), ("sin etiqueta", None)]
    return train_text_model(spark.createDataFrame(rows, "text string, lang string"))


def test_sample_page_languages_match_url_path_labels(spark):
    labels = {
        page_id: url.split("/")[3]
        for page_id, url in read_input_rows("sf0.01", "pages", "page_id", "url")
    }
    predictions = queries.page_languages(spark, data_dir("sf0.01")).collect()
    assert sorted(row.page_id for row in predictions) == sorted(labels)
    n_correct_combined, n_correct_text_only = (
        sum(row[name] == labels[row.page_id] for row in predictions)
        for name in ("lang", "text_lang")
    )
    assert n_correct_combined >= n_correct_text_only > 0.9 * len(labels)


def test_extracts_html_and_url_features(spark, model):
    rows = [
        (
            1,
            "HTTPS://me@Blog.Shop.example.co.uk:8080/x",
            "<HTML class=a xml:lang='en-GB'>",
        ),
        (
            2,
            "//a.example.de./",
            '<html><meta content="DE" http-equiv="Content-Language"><p lang="en">',
        ),
        (
            3,
            "http://192.0.2.7/",
            f"<script>'</p>{ENGLISH}'</script><!-- {ENGLISH} --><style>{ENGLISH}",
        ),
        (4, "not an address", None),
    ]
    assert values(
        extract_page_features(make_pages_df(spark, rows), model),
        "declared",
        "host",
        "domain",
        "suffix",
        "text_fit",
    ) == [
        ("", "", "", "", [0, 0]),
        ("", "192.0.2.7", "192.0.2.7", "", [0, 0]),
        ("de", "a.example.de", "example.de", "de", [0, 0]),
        ("en", "blog.shop.example.co.uk", "example.co.uk", "uk", [0, 0]),
    ]


def test_each_signal_determines_language_when_others_are_missing(spark, model):
    rows = [
        *[(1, "http://a.one.test/", GERMAN)] * 5,
        (2, "http://a.one.test/", ""),
        (3, "http://b.one.test/", None),
        (4, "http://two.test/", ""),
        (5, "http://example.uk/", ""),
        (6, None, '<html lang="en">'),
        (7, None, None),
        (8, "http://example.de/", "<html lang=de>" + "<br>" * 100_000 + ENGLISH),
        (None, None, "<html lang=xx>" + GERMAN),
    ]
    predictions = identify_languages(
        make_pages_df(spark, rows), model, strength=5, trust=0.8
    ).collect()
    by_id = {
        row.page_id: (row.lang, round(row.confidence, 4), row.text_lang)
        for row in predictions
    }
    # Five German pages plus a uniform prior of strength 5 give 7.5 / 10, whether the host, domain or suffix is shared.
    assert len(predictions) == len(rows) and by_id == {
        1: ("de", 1, "de"),
        2: ("de", 0.75, None),
        3: ("de", 0.75, None),
        4: ("de", 0.75, None),
        5: ("en", 0.9, None),
        6: ("en", 0.9, None),
        7: ("de", 0.5, None),
        8: ("en", 1, "en"),
        None: ("de", 1, "de"),
    }


def test_empty_input(spark, model):
    assert identify_languages(make_pages_df(spark, []), model).count() == 0
    untrained_model = train_text_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert values(
        identify_languages(make_pages_df(spark, [(1, None, GERMAN)]), untrained_model),
        "lang",
    ) == ["und"]
