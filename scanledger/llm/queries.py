"""Queries that run each operator, with its production settings, on a full table in `data_dir`.

The results are compact reports with one row per document, page or piece. Large operator outputs
are replaced by digests so that two runs or two implementations can be compared.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    isnotnull,
    length,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
    try_sum,
    when,
)

from scanledger.llm.bpe import decode_ids, encode_texts, read_ranks
from scanledger.llm.copies import ExactDedupConfig, find_exact_duplicate_groups
from scanledger.llm.extraction import extract_main_text
from scanledger.llm.frames import materialize, resolve_tokenizer_path
from scanledger.llm.infill import fill_in_middle, restore_text
from scanledger.llm.language import identify_language, train_language_model
from scanledger.llm.minhash import find_near_duplicate_groups
from scanledger.llm.packing import tokenize_into_pieces, pack_pieces
from scanledger.llm.passages import (
    LONG_PASSAGE_WINDOW,
    find_repeated_spans,
    remove_repeated_passages,
    text_key,
    total_span_bytes,
)
from scanledger.llm.quality import fit_quality_model, score_quality, select_trusted_docs
from scanledger.llm.secret_scan import BASE_RULES, ScanLedger, scan_secrets
from scanledger.llm.spotsigs import match_documents
from scanledger.llm.tables import has_corpus_table, read_corpus_table
from scanledger.llm.toxicity import score_toxicity, train_toxicity_model
from scanledger.llm.vector_codes import encode_vectors, fit_codebooks
from scanledger.operators.joins import lookup_join

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are `held_out` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(1, folds=3).alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs.drop("lang"), model).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = tokenize_into_pieces(
        _read_document_texts(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(_read_document_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 400-byte strings, with a digest of the rest.

    Also reports repeated passages of 50 or more words, which are often under 400 bytes.
    """
    docs = _read_document_texts(spark, data_dir)
    report = remove_repeated_passages(docs.withColumn("key", text_key())).select(
        "key",
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    passages = lookup_join(
        materialize(report), find_repeated_spans(docs, LONG_PASSAGE_WINDOW), ["key"]
    )
    return passages.withColumns(
        {
            "has_passage": isnotnull("spans"),
            "n_passage_bytes": total_span_bytes(col("spans")),
        }
    ).drop("key", "spans")


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of documents with matching spot signatures."""
    return match_documents(_read_document_texts(spark, data_dir))


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for base rules.

    Given the `ledger` directory of an earlier run, only new texts and changed rules are scanned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        _read_document_texts(spark, data_dir), ScanLedger(spark, ledger)
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept.

    The trusted texts are those labelled high quality, excluding a fifth that are `held_out` for
    evaluation. An unlabelled corpus is scored against its own plain prose.
    """
    docs = _read_document_texts(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    trusted = None
    if has_corpus_table(spark, data_dir, "labels"):
        trusted = select_trusted_docs(
            docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        )
    scored_docs = score_quality(docs, fit_quality_model(docs, trusted))
    return scored_docs.drop("text").withColumn("held_out", held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans. A fifth are `held_out` from training."""
    docs = _read_document_texts(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    spans = transform("toxic_spans", lambda span: concat_ws(":", span.start, span.end))
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(spans, ",").alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizers))
    return decode_ids(
        encode_texts(_read_document_texts(spark, data_dir), ranks).drop("text"), ranks
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 8-byte code, error, label error total and codebook digest.

    Null labels are aggregated as one group. A sum that overflows 64 bits is null.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    encoded = encode_vectors(vectors, codebooks)
    encoded = materialize(
        encoded.select("vec_id", "code", "error", struct("label").alias("label"))
    )
    label_error = when(count("error") == count("*"), try_sum("error")).alias(
        "label_error"
    )
    components = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return lookup_join(
        encoded, materialize(encoded.groupBy("label").agg(label_error)), ["label"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of its output and restored text."""
    return fill_in_middle(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The highest id in each group is kept."""
    groups = find_exact_duplicate_groups(
        _read_document_texts(spark, data_dir), ExactDedupConfig(keep_greatest=True)
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership using a deterministic hash of `doc_id`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
