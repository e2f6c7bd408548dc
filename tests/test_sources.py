"""Tests for readers and writers. The malformed documents and workbooks are synthetic."""

import csv
import io
import json
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import StructType
from scanledger.sinks.exports import read_csv, write_csv
from scanledger.sources.delimited import parse_csv_files, explode_csv_records
from scanledger.sources.landed import (
    parse_json_lines,
    read_folder,
    log_rejects,
    with_parsed_json,
)
from scanledger.sources.tables import read_table
from scanledger.sources.workbooks import read_first_column
from tests.support.tables import (
    at,
    to_multiset,
    make_df,
    landed,
    workbook,
    make_workbook_from_xml,
)


def test_fields_are_parsed_only_from_well_formed_json_objects(spark):
    expected_by_text = {
        '{"a": "x", "b": {"c": 1}}': "x",
        ' {"a": 12}\r': "12",
        '{"b": "of another type", "a": "x"}': "x",
        '{"a": "x", "b": {"c": 1}': None,
        '{"a": "x", "b": {"c": tru}}': None,
        '{"a": "x"} and more': None,
        '{"a": "x"},"more":1': None,
        '{"a": "x"},"complete":true}': None,
        '{"a": "x"}{"a": "y"}': None,
        "{'a': 'x'}": None,
        '[{"a": "x"}]': None,
        '{"A": "x"}': None,
        "": None,
        None: None,
    }
    input_df = make_df(spark, "text string", zip(expected_by_text))
    parsed_df = with_parsed_json(
        input_df, "document", "text", "struct<a: string, b: struct<c: int>>"
    )
    assert to_multiset(parsed_df.select("text", "document.a")) == to_multiset(
        expected_by_text.items()
    )


def test_json_validation_matches_strict_parser_on_mutated_input(spark):
    valid_json = '{"a": "x\\n", "b": {"c": 10, "z": [true]}, "d": [{"c": 1}, {"e": "y"}], "z": {}}'
    mutations = {valid_json[:end] for end in range(len(valid_json))}
    for index in range(len(valid_json)):
        for char in ["", "\t", *'"\\{}[],:0x']:
            mutations.add(valid_json[:index] + char + valid_json[index:])
            mutations.add(valid_json[:index] + char + valid_json[index + 1 :])

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    schema = "struct<a: string, b: struct<c: string>, d: array<struct<c: string, e: string>>>"
    parsed_df = with_parsed_json(
        make_df(spark, "text string", zip(mutations)), "document", "text", schema
    )
    accepted = {row.text for row in parsed_df.filter(isnotnull("document")).collect()}
    assert accepted == set(filter(is_json_object, mutations))


def test_csv_parsing_matches_stdlib_on_random_input(spark, deliver):
    rng = random.Random(0)
    tokens = ["a", " ", ";", ";", '"', '"', "\n", "\r\n", "\\"]
    bodies = ["x;y\n" + "".join(rng.choices(tokens, k=14)) for _ in range(2000)]
    expected = []
    for file_id, body in enumerate(bodies):
        _, *records = filter(
            None, csv.reader(io.StringIO(body, newline=""), delimiter=";")
        )
        expected += [
            (file_id, n, *[*record, ""][:2])
            for n, record in enumerate(records, start=1)
        ]

    data_dir = deliver(
        landed_files=[landed(n, "comments", body) for n, body in enumerate(bodies)]
    )
    files_df = parse_csv_files(read_table(spark, data_dir, "landed_files"), ";")
    assert to_multiset(explode_csv_records(files_df, ";", ["x", "y"])) == to_multiset(
        expected
    )


def test_folder_is_read_as_landed_files(spark, tmp_path, caplog):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "log.jsonl").write_text(
        '{"a": "Юг"}\n\n{"a": "cut\n', encoding="utf-8"
    )
    lines_df = parse_json_lines(
        read_folder(spark, str(tmp_path), "log", as_text=True), "struct<a: string>"
    )
    assert to_multiset(lines_df.select("record.a")) == to_multiset([("Юг",), (None,)])
    assert log_rejects(lines_df.filter(isnull("record")), "bad lines") == 1
    assert "skipped 1 bad lines" in caplog.text and "log.jsonl" in caplog.text


def test_million_character_csv_field_is_not_truncated(spark, deliver):
    comment = 'say "no";\n' * 100_000
    body = 'id;comments\n1;"' + comment.replace('"', '""') + '"\n2;"never closed\n3;x'
    files_df = read_table(
        spark, deliver(landed_files=[landed(1, "comments", body)]), "landed_files"
    )
    records_df = explode_csv_records(
        parse_csv_files(files_df, ";"), ";", ["comments", "absent"]
    )
    assert to_multiset(records_df) == to_multiset(
        [(1, 1, comment, ""), (1, 2, "never closed\n3;x", "")]
    )


def test_read_first_column_handles_each_cell_type():
    rows_xml = """
        <row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>9</v></c></row>
        <row r="3"><c r="AA3"><v>9</v></c></row>
        <row r="4"><c r="A4" s="1"/></row>
        <row r="5"><c r="A5"><v>1.0000123E7</v></c></row>
        <row><c><v>12.50</v></c></row>
        <row r="9"><c r="A9" t="str"><f>B2</f><v>00123</v></c></row>
    """
    shared_strings = "<si><t>unused</t></si><si><r><t> A1</t></r><r><t>23</t></r><rPh><t>x</t></rPh></si>"
    assert read_first_column(
        make_workbook_from_xml(["", rows_xml], shared_strings)
    ) == [
        (2, 2, " A123"),
        (2, 5, "10000123"),
        (2, 6, "12.50"),
        (2, 9, "00123"),
    ]


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"%PDF",
        workbook(["A12345"])[:-30],
        make_workbook_from_xml(["<row>"]),
        make_workbook_from_xml(['<row><c t="s"><v>5</v></c></row>']),
        make_workbook_from_xml(['<row r="99999999999"><c><v>5</v></c></row>']),
    ],
    ids=[
        "no bytes",
        "foreign",
        "cut off",
        "broken xml",
        "unknown string",
        "impossible row",
    ],
)
def test_read_first_column_returns_none_for_unreadable_workbook(content):
    assert read_first_column(content) is None


def test_csv_round_trip(spark, tmp_path):
    rows = [(1, ' a;"b"\nЮг \\ ', at("2026-03-08 02:30")), (2, None, None)]
    input_df = make_df(spark, "id long, text string, time timestamp_ntz", rows)
    write_csv(input_df, f"{tmp_path}/out", ";")
    assert to_multiset(
        read_csv(spark, f"{tmp_path}/out", ";", input_df.schema)
    ) == to_multiset(rows)
    with pytest.raises(ValueError, match="absent: comments"):
        read_csv(spark, f"{tmp_path}/out", ";", StructType.fromDDL("comments string"))


def test_partitioned_export_writes_one_directory_per_value(spark, tmp_path):
    codes_df = make_df(spark, "code string", zip(["33", "n/a", "Юг", "", None, ".."]))
    write_csv(codes_df, f"{tmp_path}/out", by="code")
    assert (
        len(
            {
                part_file.parent
                for part_file in Path(tmp_path, "out").glob("group=*/*.csv")
            }
        )
        == 6
    )
