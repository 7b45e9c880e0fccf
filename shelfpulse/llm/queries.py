"""Predefined queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from shelfpulse.llm.embedding_dedup import find_near_duplicate_vectors
from shelfpulse.llm.language import LanguageModel, fit_language_model
from shelfpulse.llm.packing import pack_sequences
from shelfpulse.llm.piece_model import PieceModel
from shelfpulse.llm.simhash import find_near_duplicate_components
from shelfpulse.llm.tables import held_out, read_corpus
from shelfpulse.llm.tokenizer import encode_and_verify, token_count
from shelfpulse.llm.top_k import top_k
from shelfpulse.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from shelfpulse.llm.vectors import quantize

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``path``, defaulting to the model in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of a model, or set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents, excluding the held-out set."""
    return fit_language_model(
        read_corpus(spark, data_dir, "documents").filter(~held_out())
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster (4-word shingles, Hamming distance at most 4)."""
    return find_near_duplicate_components(read_corpus(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate cluster (same label, cosine similarity at least 0.98)."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def pack_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        documents.select(
            "doc_id",
            token_count("text", load_piece_model(model_path)).alias("n_tokens"),
        )
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the packing plan for all documents."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), model_path)


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, token count and encode/decode round-trip check."""
    encoding = encode_and_verify("text", load_piece_model(model_path))
    encoded = read_corpus(spark, data_dir, "documents").select(
        "doc_id", encoding.alias("encoded")
    )
    return encoded.select("doc_id", "encoded.*").withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the token count of each document."""
    n_tokens = token_count("text", load_piece_model(model_path))
    return read_corpus(spark, data_dir, "documents").select(
        "doc_id", n_tokens.alias("n_tokens")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    score = train_toxicity_model(spark, data_dir).score("text")
    documents = read_corpus(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score, rejection flag and held-out flag."""
    prediction = train_language_model(spark, data_dir).identify("text")
    predicted = read_corpus(spark, data_dir, "documents").select(
        "doc_id", prediction.alias("prediction")
    )
    return predicted.select("doc_id", held_out().alias("held_out"), "prediction.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, after quantising to steps of 1/256."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return top_k(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, exclude_self=True
    )
