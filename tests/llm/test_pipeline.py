import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from scanledger.llm import queries
from scanledger.llm.frames import materialize, resolve_tokenizer_path
from scanledger.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    collect_sorted,
    prose,
    write_corpus,
)
from tests.support.tables import make_df

REPORTS = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not function.__name__.startswith("_")
]
EDGE_CASE_ROWS = [
    *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, prose(0, 100), "en"), (None, prose(1, 100), "de"), (None, None, "en")] * 2,
]


def test_each_stage_transforms_documents_and_preserves_columns(spark):
    clean_text = prose(1, 200)
    passage = prose(2, 100)
    long_text = prose(3, 50_000)
    texts = {
        None: prose(4, 100),
        1: clean_text,
        2: edited(clean_text, 0, 2),
        3: f"{prose(5, 100)}({passage})",
        4: f"{prose(6, 100)}[{passage}]",
        5: f"{prose(7, 100)} password=made-up-for-the-test",
        6: prose(8, 300).replace(" ", "%%% "),
        7: long_text,
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    conflicting_columns = dict.fromkeys(
        ["kept", "row", "key", "new", "spans", "blob", "ids"], lit("mine")
    )
    docs = make_df(spark, SCHEMAS["documents"], rows + rows[:3]).withColumns(
        conflicting_columns
    )
    columns, row_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        output_rows = docs.collect()
        row_counts.append(len(output_rows))
        assert docs.columns == columns
        assert all(
            row[2:] == (None, "web", len(row.text), *["mine"] * 7)
            for row in output_rows
        )
    assert row_counts == [10, 6, 6, 6]

    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    token_ids_by_doc = {}
    for row in corpus_pipeline.pack(spark, docs, "unused").orderBy("piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4")
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {
        None: texts[None],
        1: clean_text,
        3: f"{prose(5, 100)}()",
        4: f"{prose(6, 100)}[]",
        5: f"{prose(7, 100)} [REDACTED]",
        7: long_text,
    }


def test_later_stages_keep_null_and_empty_texts_and_span_removal_leaks_no_secrets(
    spark,
):
    passage = prose(1, 80) + " password="
    short_passage = " ".join(map(str, range(51)))
    cases = [
        (None, None),
        ("", ""),
        # These passwords are fake test values.
        (f"é one {passage}first-made-up-value {prose(2, 70)}", f"é one {prose(2, 70)}"),
        (f"ö two {passage}other-made-up-thing {prose(3, 70)}", f"ö two {prose(3, 70)}"),
        (f"{prose(4, 50)} {short_passage} end", f"{prose(4, 50)}  end"),
    ]
    docs = documents(spark, [text for text, _ in cases] + [short_passage + "\n"])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = materialize(stage(spark, docs, "unused"))
    assert [row.text for row in collect_sorted(docs)] == [
        expected for _, expected in cases
    ]
    pieces = collect_sorted(corpus_pipeline.pack(spark, docs, "unused"))
    assert [row.length for row in pieces[:2]] == [1, 1]


def test_pipeline_handles_null_and_duplicate_rows_end_to_end(spark, tmp_path):
    docs = [dict(zip(("doc_id", "text", "lang"), row)) for row in EDGE_CASE_ROWS]
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=[{"doc_id": None, "quality": 1}]
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row.doc_id for row in pieces) == {20: 1, None: 1}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently on empty or edge-case corpora and yield their futures."""
    data_dirs = {"empty": write_corpus(tmp_path_factory.mktemp("empty"))}
    data_dirs["odd"] = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            dict(zip(("doc_id", "text", "lang"), row)) for row in EDGE_CASE_ROWS
        ],
        pages=[dict(zip(("page_id", "html", "url"), row)) for row in EDGE_CASE_ROWS],
        embeddings=[
            {"vec_id": row[0], "embedding": [len(row[1] or "")] * 8}
            for row in EDGE_CASE_ROWS
        ],
        labels=[
            {"doc_id": None, "toxic": 1},
            {"doc_id": 1},
            *[{"doc_id": 20, "toxic": 1}] * 2,
        ],
    )

    def run_job(job, rows):
        return job(spark, data_dirs[rows]).collect()

    items = [item for item in request.session.items if item.parent is request.node]
    cases = [item.callspec.params for item in items if hasattr(item, "callspec")]
    pool = ThreadPoolExecutor(4)
    yield {(case["job"], case["rows"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("rows", ["empty"])
@pytest.mark.parametrize("job", [corpus_pipeline.run, *REPORTS])
def test_empty_tables_return_no_rows(results, job, rows):
    assert results[job, rows].result() == []


@pytest.mark.parametrize("rows", ["odd"])
@pytest.mark.parametrize("job", REPORTS)
def test_null_and_duplicate_rows_each_produce_a_complete_output_row(results, job, rows):
    output_rows = results[job, rows].result()
    assert Counter(row[0] for row in output_rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    id_columns = {
        "doc_id",
        "page_id",
        "vec_id",
        "url",
        "component_id",
        "class_id",
        "keep_id",
    }
    for row in map(Row.asDict, output_rows):
        expected_nulls = (
            {"prefix_chars", "middle_chars"} if row.get("form") == "plain" else set()
        )
        assert {
            name for name, value in row.items() if value is None
        } - id_columns == expected_nulls
