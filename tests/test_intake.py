"""Test landing folder ingestion with synthetic files."""

import os
import threading
import time

import pytest

from scanledger.cli import main
from scanledger.plans.intake import landing_folder_intake
from scanledger.registers.reshoots import registry_table
from scanledger.sinks.exports import read_csv
from tests.support.costs import unreadable
from tests.support.examples import task
from tests.support.tables import to_multiset, exported, workbook

# Path -> (content, expected record count or None if the file is rejected).
FILES = {
    "uploads/1.xlsx": (workbook(["11111", "x"]), 2),
    "uploads/2.XLSX": (workbook(["22222"]), 1),
    "uploads/3.xlsx": (b"broken", None),
    "uploads/4.pdf": (workbook(["44444"]), None),
    "uploads/5.xlsx": (b"", None),
    "comments/6.csv": (b'comments;status\n"a ""b""\nc";new\n', 1),
    "comments/7.csv": (b"status\nnew\n", None),
    "tickets/8.json": (b'[1, "x", null]', 3),
    "tickets/9.json": (b"{}", None),
    "appeals/10.json": (b'{"result": {"items": []}}', 0),
    "dismissals/11.json": (b'{"result": {"items": {}}}', None),
    "crm_users/12.json": (b'{"result": [{}]}', 1),
    "crm_fields/13.json": (b'{"result": {"fields": {"a": {}, "b": 1, "a": null}}}', 2),
    "crm_fields/14.json": (b'{"result": {"fields": []}}', None),
    "grids/15.json": (b'{"board": "main"}', 0),
    "grids/16.json": (b'{"tables": []}', None),
    "load_log/17.jsonl": (b'{}\n{}\n[1]\n{"cut', 2),
    "inpatient_orders/18": (b"null", None),
}


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "an inbox"
    for index, (name, (content, _)) in enumerate(FILES.items()):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (0, 10**9 + index))
    return folder


@pytest.mark.parametrize(
    "options, numbers", [([], ["A11111", "A22222"]), (["--newest-only"], ["A22222"])]
)
def test_every_file_is_accepted_or_rejected(
    spark, inbox, warehouse, tmp_path, options, numbers
):
    path_args = [
        "--data",
        str(inbox),
        "--target",
        warehouse.folder,
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["landing_folder_intake", *path_args, *options], spark) == 0
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(
        (
            file_id,
            name.split("/")[0],
            len(content),
            record_count is not None,
            record_count,
        )
        for file_id, (name, (content, record_count)) in enumerate(
            FILES.items(), start=1
        )
    )
    rejected = exported(warehouse.folder, "rejected_files")[""]
    reasons = {row["file_path"].rpartition("/")[2]: row["reason"] for row in rejected}
    assert (len(reasons), reasons["5.xlsx"], reasons["7.csv"]) == (
        9,
        "empty",
        "no comments column",
    )
    assert (
        exported(warehouse.folder, "comment_csv_clean", ";")[""][0]["comments"]
        == "a b c"
    )
    registry_df = registry_table(warehouse).read()
    assert to_multiset(registry_df.select("accession_number")) == to_multiset(
        zip(numbers)
    )


def test_hidden_nested_and_root_level_files_are_listed(spark, tmp_path):
    names = [
        "tickets/_3.json",
        "tickets/2026/06/8.json",
        "tickets/100% a=b/.9",
        "stray.json",
    ]
    for record_count, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(str([0] * record_count))
    intake_df = landing_folder_intake(spark, str(tmp_path)).select("feed", "records")
    assert to_multiset(intake_df) == to_multiset(
        [("tickets", 0), ("tickets", 1), ("tickets", 2), (None, None)]
    )


def test_rerun_reads_only_new_and_changed_files_but_lists_all(spark, inbox, warehouse):
    def run_intake(**options):
        intake_df = landing_folder_intake(
            spark, str(inbox), target=warehouse.folder, **options
        )
        return dict(intake_df.select("file_id", "records").collect())

    expected = run_intake(newest_only=True)
    (inbox / "tickets/9.json").write_text("[1]")
    (inbox / "tickets/8.json").rename(inbox / "tickets/20.json")
    (inbox / "comments/21.csv").write_text("comments\nlater\n")
    expected |= {9: 1, 20: expected.pop(8), 21: 1}
    with unreadable(inbox / name for name in FILES if not name.startswith("tickets")):
        assert run_intake() == expected
    comments_df = read_csv(spark, warehouse.current_export("comment_csv_clean"), ";")
    assert to_multiset(comments_df.select("file_id", "comments")) == to_multiset(
        [("6", "a b c"), ("21", "later")]
    )
    registry_df = registry_table(warehouse).read().select("accession_number")
    assert to_multiset(registry_df) == to_multiset([("A11111",), ("A22222",)])


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert landing_folder_intake(spark, str(tmp_path)).count() == 0
