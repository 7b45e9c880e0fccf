"""Tests for the factorization machine and the toxicity model. All insults and target groups are fictional."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, translate

from shelfpulse.llm.factorization import FactorizationMachine, TrainingConfig
from shelfpulse.llm.queries import toxicity_scores
from shelfpulse.llm.tables import held_out, read_corpus
from shelfpulse.llm.terms import SparseRows
from shelfpulse.llm.toxicity import THRESHOLD, fit_toxicity
from tests.llm.support import (
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score_texts(spark, model, texts):
    return [
        score
        for (score,) in make_documents_df(spark, texts)
        .select(model.score("text"))
        .collect()
    ]


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    features = [(0, 0.5), (2, -1.0), (3, 0.3)]
    rows = SparseRows(np.array([0, 0, 3]), *map(np.array, zip(*features)))
    logit = model.bias[0] + sum(model.weights[i] * x for i, x in features)
    for (i, x), (j, y) in itertools.combinations(features, 2):
        logit += model.factors[i] @ model.factors[j] * x * y
    assert model.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp([-model.bias[0], -logit]))
    )

    def compute_loss():
        return -np.log(model.probabilities(rows)).mean()

    for params, gradient in zip(
        (model.bias, model.weights, model.factors), model.gradients(rows, np.ones(2))
    ):
        for index in np.ndindex(params.shape):
            loss_before = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_feature_interactions_that_linear_weights_miss(spark):
    # Each of the four words is as common in toxic texts as in clean ones.
    label_by_pair = {
        ("vermin", "zorgians"): 1,
        ("vermin", "cellars"): 0,
        ("adore", "zorgians"): 0,
        ("adore", "cellars"): 1,
    }
    pairs = random.Random(1).choices(list(label_by_pair), k=1_600)
    texts = [
        f"{first} {generate_text('ka', 12, seed)} {second}"
        for seed, (first, second) in enumerate(pairs)
    ]
    labels = spark.createDataFrame(
        [(doc_id, label_by_pair[pair]) for doc_id, pair in enumerate(pairs[:1_200])],
        LABELS_SCHEMA,
    )
    accuracies = []
    for config in (TrainingConfig(), TrainingConfig(factor_rate=0)):
        model = fit_toxicity(make_documents_df(spark, texts), labels, training=config)
        predictions = np.array(score_texts(spark, model, texts[1_200:])) >= THRESHOLD
        accuracies.append(
            np.mean(predictions == [label_by_pair[pair] for pair in pairs[1_200:]])
        )
    assert accuracies[0] > 0.95 and accuracies[1] < 0.8


def test_held_out_precision_and_recall(spark, large_dir):
    eval_df = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(read_corpus(spark, large_dir, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = eval_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / actual_positives > 0.95
        and true_positives / predicted_positives > 0.95
    )


def test_model_is_robust_to_training_data_skewed_by_near_duplicates(spark, large_dir):
    labelled_df = read_corpus(spark, large_dir, "documents").join(
        read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    labelled_df = labelled_df.select("doc_id", "text", "toxic")
    original_text = (
        labelled_df.filter("toxic = 1 AND length(text) BETWEEN 1000 AND 2500")
        .orderBy("doc_id")
        .first()
        .text
    )
    suffix = translate(col("id").cast("string"), "0123456789", "aeioustrnm")
    near_duplicates_df = spark.range(-5_000, 0).select(
        "id", concat_ws(" ", lit(original_text), suffix), lit(1)
    )
    train_df = labelled_df.filter(~held_out()).union(near_duplicates_df)
    predicted = (fit_toxicity(train_df, train_df).score("text") >= THRESHOLD).cast(
        "int"
    )
    eval_df = labelled_df.filter(held_out()).withColumn("predicted", predicted)
    true_positives, predicted_positives, actual_positives = eval_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / actual_positives > 0.95
        and true_positives / predicted_positives > 0.95
    )


def test_held_out_labels_and_unrelated_columns_do_not_affect_scores(
    spark, small_dir, tmp_path
):
    labels = read_corpus(spark, small_dir, "labels").withColumn("held_out", held_out())
    labels = labels.selectExpr(
        "doc_id", "1 - quality", "IF(held_out, 1 - toxic, toxic)"
    )
    documents = read_corpus(spark, small_dir, "documents").selectExpr(
        "doc_id", "text", "'xx'", "'elsewhere'", "0L"
    )
    corpus_dir = write_corpus(
        spark, tmp_path, documents=documents.collect(), labels=labels.collect()
    )
    assert sorted(toxicity_scores(spark, corpus_dir).collect()) == sorted(
        toxicity_scores(spark, small_dir).collect()
    )


def test_handles_nulls_duplicates_and_edge_case_texts(spark):
    texts = [
        generate_text("ka", 30, seed) + " blargh blargh" * (seed % 5 == 0)
        for seed in range(300)
    ] + [None, ""]
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(300)] + [
        (300, 0),
        (301, None),
        (None, 1),
        (5, 1),
        (999, 1),
    ]
    documents = add_conflicting_columns(
        make_documents_df(spark, texts), "id", "label", "toxic", "score"
    )
    model = fit_toxicity(
        documents.union(documents), spark.createDataFrame(label_rows, LABELS_SCHEMA)
    )
    long_text = generate_text("ka", 150_000, 1)
    scores = score_texts(
        spark,
        model,
        [
            None,
            "",
            "12 !",
            long_text,
            "Blargh, blarghs!",
            long_text + " blargh" * 2_000,
        ],
    )
    assert scores[0] == scores[1] == scores[2]
    assert [score >= THRESHOLD for score in scores] == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("marks", [[], [(0, 0)]])
def test_predicts_non_toxic_without_positive_training_examples(spark, marks):
    model = fit_toxicity(
        make_documents_df(spark, ["some text"]),
        spark.createDataFrame(marks, LABELS_SCHEMA),
    )
    assert all(
        0 <= score < THRESHOLD
        for score in score_texts(spark, model, ["some text", None])
    )
