"""Corpus table schemas and reader. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It must have the columns in ``SCHEMAS``; wider types and extra columns are allowed."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
