"""Tests for text-based language identification, including accuracy on held-out documents."""

import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    add_conflicting_columns,
)
from warnpanel.llm import language_id
from warnpanel.llm.jobs import document_languages
from warnpanel.llm.language_id import (
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
)
from warnpanel.session import create_local_dataframe

# Synthetic training sentences.
LABELLED_TEXTS = [
    (
        "en",
        "The weather is fine and the children are playing in the garden with their friends.",
    ),
    ("de", "Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten."),
    ("ru", "Погода хорошая, и дети играют в саду со своими друзьями."),
    ("xx", "123 456"),
    ("yy", None),
    (None, "The label is missing."),
]


def labelled(spark, rows=LABELLED_TEXTS):
    return create_local_dataframe(spark, rows, "lang string, text string")


def predict_languages(spark, profiles, texts: list) -> list[tuple]:
    result = identify_languages(
        make_documents_df(spark, list(enumerate(texts))), profiles
    )
    return [(row.lang_pred, row.score) for row in sorted(result.collect())]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(add_conflicting_columns(labelled(spark)))


def test_classifies_unseen_sentences_and_texts_without_letters(spark, profiles):
    texts = [
        "THEY ARE WITH THE CHILD",
        "Die Freunde sind schön",
        "Дети в саду",
        "12-3!",
        "",
        None,
    ]
    predictions = predict_languages(spark, profiles, texts)
    assert profiles.languages == ["de", "en", "ru"]
    assert [lang for lang, _ in predictions[:3]] == ["en", "de", "ru"]
    assert predictions[3:] == [("und", 0.0)] * 3


def test_uses_letter_order_and_breaks_ties_alphabetically(spark):
    profiles = fit_language_profiles(
        labelled(spark, [("b", "abcd"), ("c", "dcba"), ("a", "abcd")])
    )
    predictions = predict_languages(spark, profiles, ["abcd", "dcba"])
    assert predictions == [("a", pytest.approx(1)), ("c", pytest.approx(1))]


def test_profiles_are_independent_of_partitioning(spark, profiles, as_on_a_cluster):
    repartitioned_profiles = fit_language_profiles(labelled(spark).repartition(4))
    assert (repartitioned_profiles.prototypes == profiles.prototypes).all()


def test_unknown_scripts_are_rejected(spark, profiles):
    rows = [
        (1, "the children"),
        (2, "子供たちは庭で遊んでいます"),
        (3, "4 + 4"),
        (4, None),
    ]
    assert (
        filter_known_languages(make_documents_df(spark, rows), profiles).collect()
        == rows[:1]
    )


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    empty_profiles = fit_language_profiles(labelled(spark, []))
    assert predict_languages(spark, empty_profiles, ["words"]) == [("und", 0.0)]
    rows = [(1, "words"), (2, "4 + 4")]
    assert (
        filter_known_languages(make_documents_df(spark, rows), empty_profiles).collect()
        == rows[:1]
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="right column"):
        fit_language_profiles(labelled(spark))


def test_handles_edge_case_rows(spark, profiles):
    docs = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumn("score", F.lit("replaced"))
    result = identify_languages(docs, profiles)
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    predictions = {(row.text, row.lang_pred, row.score) for row in rows}
    assert len(predictions) == len({row.text for row in rows})
    assert_conflicting_columns_preserved(result)


def test_held_out_accuracy(spark, corpus_dir):
    true_labels = dict(read_rows(corpus_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
