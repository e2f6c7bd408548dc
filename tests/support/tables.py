"""Helpers for writing small source tables and comparing results."""

import csv
import io
import json
import math
import os
import re
import zipfile
from collections import Counter
from datetime import datetime
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scanledger.sources.tables import SCHEMAS

CENTRE_FACILITY_ID = 770000000001

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}

at = datetime.fromisoformat


def arrow_schema(ddl):
    columns = (column.split() for column in re.split(r",\s+", ddl.strip()))
    return pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)


def write_tables(data_dir, **tables):
    """Append one Parquet file to each given table.

    Omitted columns are null. Omitted tables are created empty if they do not exist.
    """
    for name, ddl in SCHEMAS.items():
        path = Path(data_dir, f"{name}.parquet")
        if name in tables or not path.exists():
            schema, records = arrow_schema(ddl), tables.get(name, [])
            assert {key for record in records for key in record} <= set(schema.names)
            path.mkdir(parents=True, exist_ok=True)
            _add_file(path, pa.Table.from_pylist(records, schema))
    return str(data_dir)


def _add_file(table_dir, table):
    """Add a file atomically with an increasing mtime, so streams read complete files in order."""
    part_no = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".unfinished"
    pq.write_table(table, temp_path)
    os.utime(temp_path, (0, 10**9 + part_no))
    temp_path.rename(table_dir / f"part-{part_no:03d}.parquet")


def read_records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def evaluate_column_function(spark, function, data_type, values):
    """Apply `function` to a column of `values` and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.select("place", function("value")).collect())]


def _normalize_value(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to 11 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def exported(target, name, delimiter=","):
    """Read a CSV export's rows as dicts, grouped by subdirectory ('' for top-level files)."""
    (export_dir,) = Path(target, "exports", name).iterdir()
    groups = {}
    for part_file in sorted(export_dir.rglob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as lines:
            group = "" if part_file.parent == export_dir else part_file.parent.name
            groups.setdefault(group, []).extend(
                csv.DictReader(lines, delimiter=delimiter)
            )
    return groups


def landed(file_id, feed, content, landed_at="2026-06-30", name="file"):
    """Build a `landed_files` row. Content other than text, bytes or None is serialized as JSON."""
    record = {
        "file_id": file_id,
        "feed": feed,
        "file_path": name,
        "landed_at": at(str(landed_at)),
    }
    if isinstance(content, bytes):
        return {**record, "raw_bytes": content}
    is_text = content is None or isinstance(content, str)
    return {**record, "body": content if is_text else json.dumps(content)}


def make_workbook_from_xml(sheets, shared_strings=""):
    """Build an xlsx file from each sheet's row XML. Parts are numbered in reverse sheet order."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    refs = "".join(f'<sheet r:id="r{index}"/>' for index in range(len(sheets)))
    rels = "".join(
        f'<Relationship Id="r{n}" Target="{part}"/>' for n, part in enumerate(parts)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {xmlns} xmlns:r="r"><sheets>{refs}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>"
        )
        archive.writestr("xl/sharedStrings.xml", f"<sst {xmlns}>{shared_strings}</sst>")
        for part, rows in zip(parts, sheets):
            sheet = f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>"
            archive.writestr(f"xl/{part}", sheet)
    return buffer.getvalue()


def workbook(*sheets):
    """Build an xlsx file with each sheet's strings in column A."""

    def render_row(n, text):
        return f'<row r="{n}"><c r="A{n}" t="inlineStr"><is><t>{escape(text)}</t></is></c></row>'

    return make_workbook_from_xml(
        ["".join(map(render_row, count(1), texts)) for texts in sheets]
    )
