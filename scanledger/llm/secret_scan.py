"""Incremental secret scanning backed by a ledger of blobs, using only built-in Spark functions.

Each text version is identified by its SHA-256, and each rule by a digest of its definition. The
ledger records the findings of each rule version for each blob, including empty results. A run scans
only the pairs missing from the ledger, so duplicates, renames and unchanged history are not
rescanned, and editing a rule reruns only that rule. The ledger stores offsets, never secrets.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    encode,
    inline,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from scanledger.llm.frames import (
    columns_except,
    freeing_shuffles,
    let,
    named,
    materialize,
    sanitized_text,
)
from scanledger.operators.joins import lookup_join
from scanledger.session import new_temp_path, configure_session

REDACTED = "[REDACTED]"
LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<start: long, end: long>>"
FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """Finds the leftmost, non-overlapping matches of the Java regex `pattern`.

    The pattern must never match the empty string. The full match is reported as a finding if
    capture group `group` has at least `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return hashlib.sha256(definition.encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of some common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


class ScanLedger:
    """An append-only Parquet directory with one row per scanned blob and rule version.

    Each row is self-contained, so an interrupted write loses progress but leaves the ledger valid.
    If `path` is omitted, a new ledger is created in the session's shared directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure_session(spark)
        self.path = path or new_temp_path(spark)
        empty_df = spark.range(0).select(
            lit(None).cast(f"struct<{LEDGER_SCHEMA}>").alias("row")
        )
        empty_df.select("row.*").write.mode("ignore").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def update(
        self, docs: DataFrame, rules: Sequence[SecretRule], text: str = "text"
    ) -> None:
        """Scan and record the (text, rule) pairs that are not yet in the ledger."""
        rules_by_version = {rule.version: rule for rule in rules}
        scanned_blobs = (
            self.read().groupBy("blob").agg(collect_set("rule").alias("seen"))
        )
        pending_rules = array_except(
            lit(list(rules_by_version)), coalesce("seen", array())
        )

        def with_pending_rules(blobs: DataFrame) -> DataFrame:
            distinct_blobs = blobs.dropDuplicates(["blob"])
            return distinct_blobs.join(scanned_blobs, "blob", "left").withColumn(
                "unseen", pending_rules
            )

        blobs = docs.select(_blob_hash(text), sanitized_text(text).alias("text"))
        if not self.read().isEmpty():
            # Find pending blobs by hash alone to avoid shuffling texts that need no scan.
            pending_blobs = with_pending_rules(blobs.drop("text")).filter(
                size("unseen") > 0
            )
            blobs = lookup_join(
                blobs, materialize(pending_blobs.select("blob")), ["blob"], "left_semi"
            )
        scans = [
            when(array_contains("unseen", version), _scan(col("text"), rule))
            for version, rule in rules_by_version.items()
        ]
        scan_results = inline(array_compact(array(*scans)))
        matches = with_pending_rules(blobs).select("blob", scan_results)
        with freeing_shuffles(self.spark):
            _compute_match_spans(matches).write.mode("append").parquet(self.path)

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return findings for `rules`: `blob`, `start`, `end`, `place` (rule index) and `kind`."""
        rule_structs = [
            F.struct(lit(index).alias("place"), lit(rule.kind).alias("kind"))
            for index, rule in enumerate(rules)
        ]
        matching_rules = [
            when(col("rule") == rule.version, struct)
            for rule, struct in zip(rules, rule_structs)
        ]
        return (
            self.read()
            .select("blob", "rule", inline("spans"))
            .select(
                "blob", "start", "end", inline(array_compact(array(*matching_rules)))
            )
        )


def scan_secrets(
    docs: DataFrame,
    ledger: ScanLedger | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text: str = "text",
) -> DataFrame:
    """Add `findings`, an array of (kind, start, end), to each row (a path or version of a text).

    The full text is scanned. Offsets are zero-based code points with an exclusive end. Findings are
    sorted by start, then by position in `rules`; findings from different rules may overlap. Null or
    empty text has no findings. Duplicate rows are preserved but scanned once, and empty input gives
    empty output. Other columns pass through, including nulls, unless they are named `findings`.
    """
    ledger = ledger or ScanLedger(docs.sparkSession)
    ledger.update(docs, rules, text)
    sorted_findings = array_sort(collect_set(F.struct("start", "place", "end", "kind")))
    finding_structs = transform(
        sorted_findings,
        lambda finding: F.struct(finding.kind, finding.start, finding.end),
    )
    findings_by_blob = (
        ledger.findings(rules)
        .groupBy("blob")
        .agg(finding_structs.cast(FINDINGS_TYPE).alias("found"))
    )
    joined, blob_findings = _join_by_blob(docs, findings_by_blob, text)
    findings = coalesce(blob_findings, array().cast(FINDINGS_TYPE))
    return joined.select(*columns_except(docs, "findings"), findings.alias("findings"))


def redact_secrets(
    docs: DataFrame,
    ledger: ScanLedger | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text: str = "text",
) -> DataFrame:
    """Replace each run of overlapping or adjacent findings in `text` with `REDACTED`.

    All rows and columns are preserved. Nulls and texts without findings are unchanged.
    """
    ledger = ledger or ScanLedger(docs.sparkSession)
    ledger.update(docs, rules, text)
    window_spec = Window.partitionBy("blob").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = when(
        isnull("reached") | (col("reached") < col("start")),
        F.struct(zeroifnull("reached").alias("start"), col("start").alias("end")),
    )
    clean_ranges_agg = F.struct(
        array_sort(collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
    )
    ranges_by_blob = (
        ledger.findings(rules)
        .withColumn("reached", prev_max_end)
        .groupBy("blob")
        .agg(clean_ranges_agg.alias("found"))
    )
    joined, clean_ranges = _join_by_blob(docs, ranges_by_blob, text)

    def redact(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        clean_parts = transform(
            clean_ranges.gaps, lambda gap: slice_text(gap.start, gap.end)
        )
        tail = slice_text(clean_ranges.tail, (length(utf32_text) / 4).cast("long"))
        return array_join(array_append(clean_parts, tail), REDACTED)

    # UTF-32 allows constant-time indexing. With UTF-8, every slice would scan from the start.
    redacted = let(encode(sanitized_text(text), "UTF-32"), redact)
    redacted_docs = joined.withColumn(
        text, when(clean_ranges.isNull(), named(text)).otherwise(redacted)
    )
    return redacted_docs.select(*columns_except(docs))


def _blob_hash(text: str) -> Column:
    return unhex(sha2(sanitized_text(text), 256)).alias("blob")


def _join_by_blob(
    docs: DataFrame, lookup_df: DataFrame, text: str
) -> tuple[DataFrame, Column]:
    """Join `found` by blob hash, using a name longer than any in `docs` to avoid collisions."""
    join_key = "_" * max(map(len, docs.columns)) + "blob"
    joined = lookup_join(
        docs.withColumn(join_key, _blob_hash(text)),
        lookup_df.toDF(join_key, f"{join_key}_found"),
        [join_key],
    )
    return joined, col(f"{join_key}_found")


def _scan(text: Column, rule: SecretRule) -> Column:
    """Return the rule version and each match's preceding gap, length and `min_length` check."""

    def get_lengths(parts: Column, name: str) -> Column:
        return transform(parts, lambda part: length(part)).alias(name)

    pattern = lit(rule.pattern)
    matches = arrays_zip(
        get_lengths(split(text, pattern), "gap"),
        get_lengths(regexp_extract_all(text, pattern, 0), "length"),
        transform(
            regexp_extract_all(text, pattern, rule.group),
            lambda capture: length(capture) >= rule.min_length,
        ).alias("counts"),
    )
    return F.struct(
        lit(rule.version).alias("rule"),
        when(regexp_like(text, pattern), matches).alias("matches"),
    )


def _compute_match_spans(scans: DataFrame) -> DataFrame:
    """Build ledger rows. Spark does not report match offsets, so use a running sum of lengths."""
    window_spec = Window.partitionBy("blob", "rule").orderBy("number")
    span = F.struct((col("end") - col("match.length")).alias("start"), "end")
    return (
        scans.select(
            "blob", "rule", posexplode_outer("matches").alias("number", "match")
        )
        .withColumn(
            "end", F.sum(col("match.gap") + col("match.length")).over(window_spec)
        )
        .groupBy("blob", "rule")
        .agg(array_sort(collect_list(when(col("match.counts"), span))).alias("spans"))
    )
