import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from scanledger.llm.infill import (
    Utf8OffsetIndex,
    InfillConfig,
    fill_in_middle,
    restore_text,
)
from scanledger.llm.queries import infill_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    run_corpus_sql,
    write_corpus,
)
from tests.support.tables import to_multiset

TEXTS = [
    *EDGE_CASE_TEXTS * 12,
    *["a <P> b", "<S>", "é<M>", "<<P", "S><M", "<>P<", "word", "AZaz@[`{", "😀"] * 12,
    prose(0, 400_000),
]


@settings(deadline=None, database=None)
@given(st.text())
def test_offset_index_converts_all_offsets_and_stores_only_non_ascii(text):
    index = Utf8OffsetIndex(np.frombuffer(text.encode(), np.uint8))
    offsets = np.array([len(text[:end].encode()) for end in range(len(text) + 1)])
    assert np.array_equal(index.to_bytes(np.arange(len(offsets))), offsets)
    assert np.array_equal(index.to_chars(offsets), np.arange(len(offsets)))
    assert len(index.byte_places) == sum(not char.isascii() for char in text)


def brute_force_infill(doc_id, text, method):
    units = (
        re.findall("[A-Za-z]+|[^A-Za-z]", text)
        if method.unit == "tokens"
        else list(text)
    )
    digest = hashlib.sha256(f"{method.seed}:{doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in method.sentinels)
        or sample_hash % 100 >= method.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    parts = list(map("".join, (units[:start], units[end:], units[start:end])))
    prefix, suffix, middle = map("".join, zip(method.sentinels, parts))
    if order_hash % 100 < method.suffix_first_percent:
        return len(units), "spm", len(parts[0]), len(parts[2]), suffix + prefix + middle
    return len(units), "psm", len(parts[0]), len(parts[2]), prefix + suffix + middle


@pytest.mark.parametrize(
    "method", [InfillConfig(), InfillConfig("chars", 100, 50, 7, ("«p»", "[s]", "¶"))]
)
def test_infill_matches_brute_force_and_round_trips_on_edge_cases(spark, method):
    docs = documents(
        spark, TEXTS, clashing=["row", "digest", "first_byte", "form", "n"]
    )
    restored = restore_text(col("output"), col("form"), method)
    rows = collect_sorted(fill_in_middle(docs, method).withColumn("restored", restored))
    assert list(map(tuple, rows)) == [
        (
            doc_id,
            text,
            None,
            None,
            None,
            *brute_force_infill(doc_id, text or "", method),
            text or "",
        )
        for doc_id, text in enumerate(TEXTS)
    ]
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<M>"), ("|P|", "S", "M"), ("", "a", "b")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="can overlap"):
        InfillConfig(sentinels=sentinels)


def test_report_matches_reference_sql(spark, corpus, tmp_path):
    edge_case_docs = [
        {"doc_id": n, "text": text}
        for n in (None, -1, 2**63 - 1, 5, 5)
        for text in EDGE_CASE_TEXTS
    ]
    for data_dir in (corpus, write_corpus(tmp_path, documents=edge_case_docs)):
        assert to_multiset(infill_examples(spark, data_dir)) == to_multiset(
            run_corpus_sql(data_dir, "infill_examples")
        )
