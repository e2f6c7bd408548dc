"""All passwords, keys and tokens in this module are fake test values."""

import hashlib
import random
import re

from scanledger.llm.queries import secret_findings
from scanledger.llm.secret_scan import (
    BASE_RULES,
    ScanLedger,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def by_brute_force(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_findings_match_brute_force(spark):
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "=",
        ": ",
        "'",
        "AKIA",
        "Z" * 8,
        "0f" * 6,
        "😀",
        "\n",
    ]
    fuzz_texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *fuzz_texts[:9],
        "token=token: abcdefgh",
        "é token=abcdef" * 30_000,
    ]
    docs = documents(spark, texts, clashing=["blob", "findings", "found", "start"])
    rows = collect_sorted(scan_secrets(docs, rules=BASE_RULES))
    assert [list(map(tuple, row.findings)) for row in rows] == list(
        map(by_brute_force, texts)
    )


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger = ScanLedger(spark, str(tmp_path / "ledger"))

    def scan(texts, *rules):
        rows = collect_sorted(
            scan_secrets(documents(spark, texts), ScanLedger(spark, ledger.path), rules)
        )
        return [
            [finding.kind for finding in row.findings] for row in rows
        ], ledger.read().count()

    pin_rule = SecretRule("pin", r"\d{4}")
    word_rule = SecretRule("word", "sesame")
    assert scan(["1234", "1234", "clean"], pin_rule) == ([["pin"], ["pin"], []], 2)
    assert scan(["clean", "1234"], pin_rule) == ([[], ["pin"]], 2)
    assert scan(["1234", "sesame 123"], pin_rule, word_rule) == ([["pin"], ["word"]], 5)
    assert scan(["sesame 123"], SecretRule("pin", r"\d{3}"), word_rule) == (
        [["word", "pin"]],
        6,
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"😀 token = {'ab' * 15}Z, é AKIA{'Q' * 16}": "😀 [REDACTED], é [REDACTED]",
        f"\ufeff{'0' * 24}\ufeffx": "\ufeff[REDACTED]\ufeffx",
        "see ftp://user:pw@host": "see ftp[REDACTED]host",
        "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----!": "[REDACTED]!",
    }
    docs = documents(spark, list(cases), clashing=["blob", "found"])
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in collect_sorted(redacted_df)] == list(cases.values())


def test_report_matches_brute_force_on_sample_corpus(spark, corpus, corpus_texts):
    rows = collect_sorted(secret_findings(spark, corpus))
    assert any(row.spans for row in rows)
    for row, text in zip(rows, corpus_texts, strict=True):
        findings = by_brute_force(text)
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(finding[0] == kind for finding in findings) for kind in SECRET_RULES
        ]
        assert row[1:5] == (*counts, hashlib.sha256(serialized.encode()).hexdigest())
        assert set(serialized.split(",")) - {""} <= set(row.spans.split(","))
