"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, including extra columns of any name. Empty input produces
empty output, and texts are never truncated. Documents are materialized as Parquet between stages,
so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    crc32,
    decode,
    inline,
    nullif,
    struct,
    when,
)

from scanledger.llm.frames import materialize, resolve_tokenizer_path
from scanledger.llm.minhash import drop_near_duplicates
from scanledger.llm.packing import tokenize_into_pieces, pack_pieces
from scanledger.llm.passages import (
    LONG_PASSAGE_WINDOW,
    LONG_STRING_WINDOW,
    remove_spans,
    find_repeated_spans,
    get_matched_texts,
)
from scanledger.llm.quality import drop_low_quality, select_trusted_docs
from scanledger.llm.queries import PACKING_TOKENIZER
from scanledger.llm.secret_scan import redact_secrets, scan_secrets
from scanledger.llm.tables import has_corpus_table, read_corpus_table
from scanledger.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Trusted documents are those marked good in `labels` under `sf_dir`, or all plain prose if that
    table does not exist.
    """
    if not has_corpus_table(spark, sf_dir, "labels"):
        return drop_low_quality(docs)
    return drop_low_quality(
        docs, select_trusted_docs(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group.

    Null, empty and whitespace-only texts are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 50 words or 400 bytes, and drop texts this leaves blank.

    Removing a span could strip the keyword that identifies a password, hiding it from the next
    stage. Affected texts are therefore scanned first, and their secrets are removed along with
    the spans. Texts that were already null or empty are kept.
    """
    repeated_spans = find_repeated_spans(docs, LONG_PASSAGE_WINDOW).union(
        find_repeated_spans(docs, LONG_STRING_WINDOW)
    )
    # ISO-8859-1 maps each byte to one character, so findings use byte offsets like the spans do.
    original_texts = get_matched_texts(docs, repeated_spans).select(
        "key", decode("data", "ISO-8859-1").alias("text")
    )
    spans = arrays_zip("findings.start", "findings.end").cast(
        repeated_spans.schema["spans"].dataType
    )
    secret_spans = scan_secrets(materialize(original_texts)).select("key", spans)
    cleaned_docs = remove_spans(_wrap_rows(docs), repeated_spans.union(secret_spans))
    is_modified = col("n_removed") > 0
    cleaned_docs = cleaned_docs.filter(~is_modified | col("kept_text").rlike(r"\S"))
    return _unwrap_rows(cleaned_docs, when(is_modified, col("kept_text")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a redaction marker. No rows are dropped; null text stays null."""
    return _unwrap_rows(redact_secrets(_wrap_rows(docs)), nullif("text", "row.text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the resulting pieces into training sequences.

    Returns one row per piece with its token `ids`, their checksum, its sequence and its offset in
    that sequence. Long texts are split into several pieces. A null or empty text produces a piece
    containing only the end token.
    """
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside `text` to avoid name collisions with operator columns."""
    return docs.select(struct("*").alias("row"), "text")


def _unwrap_rows(wrapped_docs: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the `row` struct, updating `text` and `n_chars` where `new_text` is not null."""
    row_schema = wrapped_docs.schema["row"].dataType
    row = col("row").withField("text", coalesce("new", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("new").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return wrapped_docs.select("row", new_text.alias("new")).select(inline(array(row)))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
