"""Parse CSV files stored in a string column, where each file has its own header."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    btrim,
    col,
    concat,
    get,
    lit,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from scanledger.functions.columns import prevent_inlining
from scanledger.functions.text import BYTE_ORDER_MARK, null_to_empty
from scanledger.sources.landed import FILE_COLUMNS

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+'


def _split_records(body: Column, separator: str) -> Column:
    field = _field_pattern(separator)
    record_pattern = rf"({field}(?:{re.escape(separator)}{field})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(body, lit(record_pattern)), "")


def _split_fields(record: Column, separator: str) -> Column:
    pattern = f"{re.escape(separator)}({_field_pattern(separator)})"
    fields = regexp_extract_all(concat(lit(separator), record), lit(pattern))
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_TEXT_PATTERN})"?'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, quoted_pattern, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_csv_files(files_df: DataFrame, separator: str) -> DataFrame:
    """Return one row per file, with its cleaned `header` names and its data `records` as raw text.

    Quoted fields may span lines and escape quotes by doubling them. Blank lines are skipped.
    """
    body = ltrim(null_to_empty("body"), lit(BYTE_ORDER_MARK))
    raw_header = _split_fields(null_to_empty(get("records", 0)), separator)
    header = transform(raw_header, lambda name: btrim(name, lit(f'{BYTE_ORDER_MARK}"')))
    return files_df.withColumn(
        "records", prevent_inlining(_split_records(body, separator))
    ).select(
        *FILE_COLUMNS,
        header.alias("header"),
        F.slice("records", 2, size("records")).alias("records"),
    )


def has_columns(*required: str) -> Column:
    """Build a predicate on `parse_csv_files` output: the header has all `required` columns."""
    return size(array_except(lit(list(required)), "header")) == 0


def explode_csv_records(
    files_df: DataFrame,
    separator: str,
    columns: Sequence[str],
    file_key: str = "file_id",
) -> DataFrame:
    """Explode `parse_csv_files` output into one row per record, numbered from 1 within each file.

    Missing fields become empty strings.
    """

    def get_field(name: str) -> Column:
        position = array_position("header", name).cast("int") - 1
        return null_to_empty(get("fields", position)).alias(name)

    return (
        files_df.select(
            file_key, "header", posexplode("records").alias("position", "record")
        )
        .withColumn("fields", _split_fields(col("record"), separator))
        .select(
            file_key, (col("position") + 1).alias("record_no"), *map(get_field, columns)
        )
    )
