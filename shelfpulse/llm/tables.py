"""Corpus table schemas and loading, and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table from ``data_dir``. ``SCHEMAS`` lists the required columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training to measure accuracy."""
    return (crc32(col(id_column).cast("string")) % 4).eqNullSafe(2)
