"""Tests for each corpus pipeline stage, and for every query on empty tables."""

import pytest

import corpus_pipeline
from shelfpulse.llm import queries
from shelfpulse.llm.tables import read_corpus
from shelfpulse.sources.scratch import materialize
from tests.llm.support import generate_text, add_conflicting_columns, write_corpus


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # "blargh" is a synthetic toxic term.
    toxic_ids = set(range(0, 300, 6))
    languages = {doc_id: ["ka", "gr"][doc_id // 150] for doc_id in range(300)}
    texts = {
        n: generate_text(language, 400, n) + " blargh" * 6 * (n in toxic_ids)
        for n, language in languages.items()
    }
    texts |= {
        400: None,
        401: "",
        402: "1234 5678",
        403: "你好世界" * 40,
        500: texts[1],
        501: texts[2].upper(),
    }
    rows = [
        (doc_id, text, languages.get(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, None, int(doc_id in toxic_ids))
        for doc_id in range(0, 300)
        if doc_id % 5
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[*rows, rows[3]], labels=labels
    )

    docs = read_corpus(spark, corpus_dir, "documents")
    docs = add_conflicting_columns(
        docs, "score", "rejected", "component_id", "n_tokens"
    )
    columns, expected_ids = docs.columns, set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {400, 401, 402, 403}, {500, 501}, set()]
    ):
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir), name)
        expected_ids -= removed_ids
        assert {row.doc_id for row in docs.collect()} == expected_ids
    assert docs.filter("bin_id IS NOT NULL").count() == len(expected_ids)


def test_pipeline_drops_toxic_and_keeps_clean_sample_documents(spark, data_dir):
    output_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    texts = {
        row.doc_id: row.text
        for row in read_corpus(spark, data_dir, "documents").collect()
    }
    labels = read_corpus(spark, data_dir, "labels").collect()
    toxic, clean = (
        {texts[row.doc_id] for row in labels if row.toxic == label} for label in (1, 0)
    )
    output_texts = {texts[doc_id] for doc_id in output_ids}
    assert len(output_texts) == len(output_ids)
    assert len(output_texts & toxic) < 0.1 * len(toxic) and len(
        output_texts & clean
    ) > 0.95 * len(clean)


@pytest.mark.parametrize(
    "query",
    [
        queries.encoded_documents,
        queries.token_counts,
        queries.toxicity_scores,
        queries.document_languages,
    ],
)
def test_scoring_prunes_columns_and_runs_one_udf_without_shuffle(
    spark, small_dir, capsys, query
):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("over_batch(") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_duplicates,
        queries.embedding_duplicates,
        queries.packed_sequences,
        queries.encoded_documents,
        queries.toxicity_scores,
        queries.token_counts,
        queries.document_languages,
        queries.nearest_vectors,
        corpus_pipeline.run,
    ],
)
def test_queries_on_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
