"""Test language identification: held-out accuracy and the effect of each signal on predictions."""

import random

import pytest
from pyspark.sql import functions as F

from civitide.llm.jobs import read_corpus
from civitide.llm.language import (
    extract_declared_language,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import documents, random_text
from tests.support import frame, to_sorted_tuples

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
WEB_DOCS_SCHEMA = "doc_id bigint, text string, url string, markup string"

# Two synthetic languages that share one syllable, labelled with real language codes.
SYLLABLES = {"de": "ka ko ku ta", "fr": "mi me mo ta"}


def sentence(language: str, seed: int) -> str:
    return random_text(random.Random(seed), 40, syllables=SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, sentence(lang, seed), lang) for lang in SYLLABLES for seed in range(50)
    ]
    rows += [(None, None, "de"), (1, "x", None)]
    return fit_language_model(documents(spark, rows, LABELLED_DOCS_SCHEMA))


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = read_corpus(spark, data_dir, "documents")
    train_df, test_df = (docs.filter(f"doc_id % 2 = {fold}") for fold in (0, 1))
    predictions = identify_languages(
        test_df, fit_language_model(train_df), host_column="source"
    )
    eval_df = predictions.join(test_df, "doc_id")
    accuracy, acceptance_rate = eval_df.selectExpr(
        "avg(int(language <=> lang))", "avg(int(accepted))"
    ).first()
    assert accuracy > 0.97 and acceptance_rate > 0.97


def test_metadata_determines_language_of_short_text_only(spark, model):
    rows = [
        (1, "tata", "http://one.com/", "fr-CA"),
        (2, "tata", "http://two.com/", "DE"),
        (3, "tata", "http://three.fr/", None),
        (4, "tata", "http://four.at/", None),
        (5, "tata", "http://five.com/fr/page", None),
        (6, "tata", "http://paris.shared.com/", None),
        (7, "tata", "http://berlin.shared.com/", None),
        (8, "tata", "http://unseen.french.co.uk/", None),
        (9, sentence("de", 9), "http://www.french.co.uk/fr/", "fr"),
    ]
    host_languages = {
        "paris.shared.com": "fr",
        "www.french.co.uk": "fr",
        "berlin.shared.com": "de",
    }
    for host, lang in [
        *host_languages.items(),
        ("other.org", "de"),
        ("more.org", "de"),
    ]:
        rows += [
            (100, sentence(lang, seed), f"http://{host}/", lang) for seed in range(30)
        ]
    predictions = identify_languages(
        documents(spark, rows, WEB_DOCS_SCHEMA),
        model,
        url_column="url",
        declared_column="markup",
    )
    languages = [
        lang
        for _, lang in to_sorted_tuples(
            predictions.filter("doc_id < 100"), "doc_id", "language"
        )
    ]
    assert languages == ["fr", "de", "fr", "de", "fr", "fr", "de", "fr", "de"]


def test_edge_case_rows_are_rejected_or_classified_normally(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 34!"), (4, "Привет, как дела"), (5, "tata")]
    rows += [
        (6, sentence("fr", 1) * 10_000),
        (None, sentence("de", 1)),
        (None, sentence("de", 1)),
    ]
    predictions = identify_languages(documents(spark, rows), model, url_column="a.b")
    assert to_sorted_tuples(predictions.filter("accepted"), "doc_id", "language") == [
        (None, "de")
    ] * 2 + [(6, "fr")]
    assert to_sorted_tuples(predictions.filter("doc_id < 4")) == [
        (doc_id, None, 0.0, False) for doc_id in (1, 2, 3)
    ]


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    untrained_model = fit_language_model(documents(spark, [], LABELLED_DOCS_SCHEMA))
    predictions = identify_languages(documents(spark, [(1, "kako")]), untrained_model)
    assert to_sorted_tuples(predictions) == [(1, None, 0.0, False)]


def test_extracts_declared_language_from_html(spark):
    expected = {
        '<!DOCTYPE html><HTML class="x" LANG="pt-BR">': "pt",
        "<html xml:lang=fr>": "fr",
        '<html><meta content="de_DE" property="og:locale">': "de",
        '<html><p lang="es">': None,
    }
    pages_df = frame(spark, "html string", [(html,) for html in expected])
    assert (
        dict(
            to_sorted_tuples(
                pages_df.select("html", extract_declared_language(F.col("html")))
            )
        )
        == expected
    )
