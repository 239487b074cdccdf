"""Language labels: held-out accuracy, spans of mixed texts, and the search against trying every path."""

import itertools

import numpy as np
import pytest

from fleetpulse.llm import languages, queries


@pytest.fixture(scope="module")
def model(spark, data_root):
    docs = queries.table(spark, f"{data_root}/sf0.01", "documents")
    return languages.learn_languages(docs, docs)


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = queries.table(spark, folder, "documents")
    found = queries.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert len(found) > 200
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.98 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_spans_of_a_mixed_text(spark, data_root, model):
    docs = queries.table(spark, f"{data_root}/sf0.01", "documents")
    french, english = (docs.where(f"lang = '{lang}' and n_chars > 600").orderBy("doc_id").first()["text"][:300] for lang in ("fr", "en"))
    text = f"{french} 😀 {english}"
    row = languages.find_languages(spark.createDataFrame([(text, "kept")], "text string, lang string"), model).first()
    assert row["lang"] == "kept"
    assert [s["lang"] for s in row["language"]["spans"]] == ["fr", "en"]
    assert abs(row["language"]["spans"][1]["start"] - 303) < 40


def test_texts_without_letters(spark, model):
    rows = spark.createDataFrame([(t,) for t in (None, "", "12 + 3 = 15", "?!", "  \n")], "text string")
    found = languages.find_languages(rows, model).select("language.*").collect()
    assert [tuple(r) for r in found] == [("und", 0.0, [])] * 5


def test_empty_tables(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert languages.find_languages(empty, model).count() == 0
    unlearned = languages.learn_languages(empty, empty)
    assert languages.find_languages(spark.createDataFrame([("words",)], "text string"), unlearned).first()["language"]["lang"] == "und"


def test_scripts_narrow_the_languages(spark):
    """Made-up corpora in two scripts: a word in Cyrillic never goes to the language written in Latin letters."""
    docs = spark.createDataFrame([(1, "one two three four " * 20, "latin"), (2, "один два три четыре " * 20, "cyrillic")], "doc_id long, text string, lang string")
    found = languages.find_languages(spark.createDataFrame([("неведомо",), ("unheard",)], "text string"), languages.learn_languages(docs, docs))
    assert [r["language"]["lang"] for r in found.collect()] == ["cyrillic", "latin"]


def test_search_equals_trying_every_path():
    rng = np.random.default_rng(3)
    lengths = [0, 1, 5, 3, 0, 6]
    first = np.cumsum([0, *lengths])
    scores = rng.normal(size=(first[-1], 3)) * 2
    labels = languages.viterbi(scores, first, switch=1.5)
    for a, b in itertools.pairwise(first):
        def value(path, a=a):
            return sum(scores[a + k, lang] for k, lang in enumerate(path)) - 1.5 * sum(x != y for x, y in itertools.pairwise(path))
        assert tuple(labels[a:b]) == max(itertools.product(range(3), repeat=b - a), key=value)
