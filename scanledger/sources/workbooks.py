"""Read the first column of xlsx workbooks. Files are unzipped in parallel on the executors."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from scanledger.sources.landed import FILE_COLUMNS, LANDING_ORDER
from scanledger.sources.tables import repartition_for_parsing

WORKBOOK_NAME_PATTERN = r"(?i)\.(xlsx|xlsm|xls)\z"

_CELLS_TYPE = pa.list_(
    pa.struct(
        [("sheet_no", pa.int32()), ("row_no", pa.int32()), ("cell_text", pa.string())]
    )
)
_SCHEMA = """
    file_id long, file_path string, landed_at timestamp_ntz,
    cells array<struct<sheet_no: int, row_no: int, cell_text: string>>
"""

# Errors raised while unzipping and parsing a truncated, encrypted or otherwise unsupported file.
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
    ArithmeticError,
)


def read_workbooks(files_df: DataFrame, newest_only: bool = False) -> DataFrame:
    """Return one row per file with an Excel extension, with all non-empty column A `cells`.

    All sheets are read. `cells` is null for an unreadable file, so a bad upload won't fail the job.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [
                read_first_column(content.as_py()) for content in batch["raw_bytes"]
            ]
            yield batch.drop_columns("raw_bytes").append_column(
                "cells", pa.array(cells, _CELLS_TYPE)
            )

    workbooks_df = files_df.filter(col("file_path").rlike(WORKBOOK_NAME_PATTERN))
    if newest_only:
        sort_key = struct(*LANDING_ORDER)
        workbooks_df = workbooks_df.filter(
            sort_key == workbooks_df.agg(F.max(sort_key)).scalar()
        )
    return repartition_for_parsing(
        workbooks_df.select(*FILE_COLUMNS, "raw_bytes")
    ).mapInArrow(parse_batches, _SCHEMA)


def read_first_column(content: bytes | None) -> list[tuple[int, int, str]] | None:
    """Return (sheet number, row number, text) per non-empty column A cell; None if unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            shared_strings = []
            if "xl/sharedStrings.xml" in archive.namelist():
                shared_strings = [
                    _string_item_text(item)
                    for item in _iter_elements(archive, "xl/sharedStrings.xml", "si")
                ]
            return [
                (sheet_no, row_no, text)
                for sheet_no, sheet_path in enumerate(
                    _iter_sheet_paths(archive), start=1
                )
                for row_no, text in _iter_first_column_cells(
                    archive, sheet_path, shared_strings
                )
            ]
    except _READ_ERRORS:
        return None


def _iter_elements(
    archive: zipfile.ZipFile, path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the XML elements with `tag`, clearing each after use to save memory on large sheets."""
    with archive.open(path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _iter_sheet_paths(archive: zipfile.ZipFile) -> Iterator[str]:
    relationships = _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        yield posixpath.normpath(
            posixpath.join("/xl", targets[attributes["id"]])
        ).lstrip("/")


def _iter_first_column_cells(
    archive: zipfile.ZipFile, sheet_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, str]]:
    row_no = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise ValueError(f"impossible row number {row_no}")
        cell = row.find("{*}c")
        if cell is not None and cell.get("r", "A").rstrip("0123456789") == "A":
            if (text := _cell_text(cell, shared_strings)) is not None:
                yield row_no, text


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    if (inline_string := cell.find("{*}is")) is not None:
        return _string_item_text(inline_string)
    value = cell.findtext("{*}v")
    if not value:
        return None
    cell_type = cell.get("t", "n")
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "n" and float(value).is_integer():
        return str(int(Decimal(value)))
    return value


def _string_item_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
