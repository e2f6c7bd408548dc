import hashlib
import random

import pytest
from pyspark.sql.functions import lower, spark_partition_id

from scanledger.llm.copies import (
    ExactDedupConfig,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    merge_runs,
)
from scanledger.llm.queries import exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_corpus_sql,
    write_corpus,
)
from tests.support.costs import measured
from tests.support.tables import to_multiset, make_df


@pytest.mark.parametrize(
    "method",
    [
        ExactDedupConfig(),
        ExactDedupConfig(keep_greatest=True, fan_in=2, digest_bytes=1),
        ExactDedupConfig(fan_in=3),
    ],
    ids=["default", "colliding digests", "uneven tree"],
)
def test_duplicate_groups_match_in_memory_reference(cluster, method):
    rng = random.Random(0)
    long_text = prose(0, 300_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text,
        long_text + " ",
        "é",
        "é",
        "É",
        *["hot"] * 500,
    ]
    texts += [str(rng.randrange(700)) for _ in range(1000)]
    docs = documents(
        cluster, texts, clashing=["digest", "size", "run", "data"]
    ).repartition(8)
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault((text or "").encode(), []).append(doc_id)
    select_id = max if method.keep_greatest else min
    digest_bytes = method.digest_bytes
    assert to_multiset(find_exact_duplicate_groups(docs, method)) == to_multiset(
        (
            doc_id,
            select_id(ids),
            len(ids),
            doc_id == select_id(ids),
            hashlib.sha256(text).digest()[:digest_bytes],
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    expected = [
        (3, "one", "a"),
        (3, "other", None),
        (None, "third", "b"),
        (7, None, "c"),
    ]
    duplicates = [
        (3, "one", "a"),
        (3, "one", "z"),
        (None, "ONE", "e"),
        expected[2],
        (8, "", "d"),
    ]
    docs = make_df(spark, "doc_id long, text string, row string", duplicates + expected)
    assert to_multiset(
        drop_exact_duplicates(docs, ExactDedupConfig(normalise=lower))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "n_runs, strides", [(1, [1]), (4, [4, 1]), (5, [8, 4, 1]), (33, [48, 16, 4, 1])]
)
def test_each_round_merges_at_most_fan_in_runs(n_runs, strides):
    assert ExactDedupConfig().strides(n_runs) == strides


def test_merge_tree_sorts_at_every_level_and_stays_distributed(cluster, tmp_path):
    entries = cluster.range(32_000, numPartitions=16).selectExpr(
        "id doc_id",
        "unhex(md5(string(if(id % 3 = 0, 0, id)))) digest",
        "x'' data",
        "0 expected",
    )
    merged = merge_runs(entries, ExactDedupConfig()).withColumn(
        "task", spark_partition_id()
    )
    with measured(cluster, tmp_path) as metrics:
        rows = merged.collect()
    assert rows == sorted(rows) and len({row.task for row in rows}) == 16
    assert max((row.size, row.keep_id) for row in rows) == (10_667, 0)
    assert metrics["largest"] == 2000

    plan = (
        merged._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        plan.count("+- Exchange")
        == plan.count("Exchange shufflepartitionidpassthrough")
        == 3
    )
    assert (
        "SortAggregate" in plan and "HashAggregate" not in plan and "Python" not in plan
    )


def test_report_matches_reference_sql(spark, corpus, tmp_path):
    edge_case_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id in (None, -(2**63), 5, 5)
        for text in EDGE_CASE_TEXTS
    ]
    for data_dir in (
        corpus,
        write_corpus(tmp_path, documents=[*edge_case_docs, {"text": "without an id"}]),
    ):
        assert to_multiset(exact_duplicates(spark, data_dir)) == to_multiset(
            run_corpus_sql(data_dir, "exact_duplicates")
        )
