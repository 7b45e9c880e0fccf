"""Build a training sequence plan from raw documents: filter by toxicity and language, deduplicate, then pack.

Each stage takes a session, the previous stage's output and the data directory, whose tables are used
to train the two classifiers. The filter stages preserve the input columns, whatever the schema.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.llm.queries import (
    train_language_model,
    pack_documents,
    train_toxicity_model,
)
from shelfpulse.llm.simhash import keep_representatives, find_near_duplicate_components
from shelfpulse.llm.tables import read_corpus
from shelfpulse.llm.toxicity import THRESHOLD
from shelfpulse.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold. Null and empty texts are scored too."""
    return docs.filter(train_toxicity_model(spark, sf_dir).score("text") < THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that match a trained language. Null texts and texts without letters are dropped."""
    return docs.filter(
        ~train_language_model(spark, sf_dir).identify("text")["rejected"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Duplicate rows are removed too."""
    return keep_representatives(docs, find_near_duplicate_components(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences. A document with no tokens gets a row with no bin assigned."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
