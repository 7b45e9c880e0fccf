"""Tests for term hashing and nearest-centroid language identification."""

import numpy as np
import pytest

from shelfpulse.llm.language import fit_language_model
from shelfpulse.llm.queries import document_languages
from shelfpulse.llm.tables import held_out, read_corpus
from shelfpulse.llm.terms import character_grams, count_terms, words_and_stems
from tests.llm.support import (
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def identify_languages(spark, model, texts):
    return [
        row
        for (row,) in make_documents_df(spark, texts)
        .select(model.identify("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data that includes a language with two scripts, duplicate rows, nulls and digit-only text."""
    styles = [("ka", "twofold"), ("ру", "twofold"), ("gr", "plain")] * 60
    rows = [
        (seed, generate_text(style, 20 + seed, seed), language)
        for seed, (style, language) in enumerate(styles)
    ]
    rows += [
        *rows[:9],
        (None, generate_text("gr", 9, 1), "plain"),
        (900, None, "plain"),
        (901, "42", "none"),
        (902, "x", None),
    ]
    return fit_language_model(
        add_conflicting_columns(
            spark.createDataFrame(rows, LABELLED_DOCS_SCHEMA),
            "language",
            "lot",
            "score",
        )
    )


def test_terms_are_counted_per_text_ignoring_case_and_punctuation():
    counts = count_terms([b"Cats, cats; cat", b"", b"at 7"], words_and_stems, 22)
    assert counts.bounds.tolist() == [0, 4, 4, 5]
    assert sorted(counts.values[:4]) == [1, 2, 2, 3]


@pytest.mark.parametrize("find_terms", [character_grams, words_and_stems])
def test_windowed_counts_match_unwindowed_counts(find_terms):
    text = generate_text("gr", 150_000, 1).encode()
    windowed = count_terms([text], find_terms, 16)
    unwindowed = count_terms([text, b""], find_terms, 16)
    assert np.array_equal(windowed.columns, unwindowed.columns) and np.array_equal(
        windowed.values, unwindowed.values
    )


def test_each_script_of_a_language_has_its_own_centroid(spark, model):
    predictions = identify_languages(
        spark, model, [generate_text(style, 300, 1_000) for style in ("ka", "ру", "gr")]
    )
    assert [row.lang_pred for row in predictions] == ["twofold", "twofold", "plain"]
    assert all(row.score > 0.95 and not row.rejected for row in predictions)


def test_rejects_out_of_distribution_texts_but_not_short_or_long_texts(spark, model):
    texts = [
        "你好世界" * 50,
        "wqxz jvvd yqqw zxdj " * 50,
        generate_text("gr", 2, 5),
        generate_text("gr", 200_000, 6),
    ]
    predictions = identify_languages(spark, model, texts)
    assert [row.rejected for row in predictions] == [True, True, False, False]
    assert {row.lang_pred for row in predictions} <= {"twofold", "plain"}


def test_prediction_uses_full_text(spark, model):
    assert (
        identify_languages(
            spark,
            model,
            [generate_text("ka", 50, 1) + " " + generate_text("gr", 90_000, 1)],
        )[0].lang_pred
        == "plain"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(identify_languages(spark, model, [None, "", " 12, 3²! 😀", "́"])) == {
        ("und", 0.0, True)
    }


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(
        spark.createDataFrame([(1, "text", None)], LABELLED_DOCS_SCHEMA)
    )
    assert identify_languages(spark, untrained_model, ["text"]) == [("und", 0.0, True)]


def test_held_out_accuracy_and_rejection_rate(spark, data_dir):
    predictions_df = document_languages(spark, data_dir).filter("held_out")
    eval_df = predictions_df.join(read_corpus(spark, data_dir, "documents"), "doc_id")
    accuracy, rejection_rate = eval_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.02


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    documents = read_corpus(spark, small_dir, "documents").withColumn(
        "held_out", held_out()
    )
    relabelled_df = documents.selectExpr(
        "doc_id", "text", "IF(held_out, 'xx', lang)", "'elsewhere'", "0L"
    )
    corpus_dir = write_corpus(spark, tmp_path, documents=relabelled_df.collect())
    assert sorted(document_languages(spark, corpus_dir).collect()) == sorted(
        document_languages(spark, small_dir).collect()
    )
