"""Corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger.llm.frames import configure_arrow_batch_size
from scanledger.sources.tables import table_path
from scanledger.storage import list_names

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all stored columns, which include at least those in `SCHEMAS`."""
    return configure_arrow_batch_size(spark).read.parquet(table_path(data_dir, name))


def has_corpus_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return f"{name}.parquet" in list_names(spark, data_dir)
