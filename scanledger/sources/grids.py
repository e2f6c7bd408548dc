"""Parse scraped dashboards: lists of tables of text cells, with header rows and a total row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    flatten,
    from_json,
    get,
    isnotnull,
    lit,
    struct,
    transform,
    translate,
    when,
)

from scanledger.functions.columns import prevent_inlining
from scanledger.functions.parsing import parse_dotted_date, parse_integer
from scanledger.functions.text import trim_space
from scanledger.sources.landed import FILE_COLUMNS, parse_json_pages

_THOUSANDS_SEPARATORS = " \N{NO-BREAK SPACE}"


class GridShape(NamedTuple):
    header_rows: int
    data_columns: int


def parse_grid_files(files_df: DataFrame, shapes: Sequence[GridShape]) -> DataFrame:
    """Return one row per file that has a `board`, with the dated `rows` of all its tables.

    Each element of `rows` has a `table_index`, a `row_index`, a `report_date` and its data `cells`
    as text. Tables beyond `shapes` are ignored. Each nesting level is parsed separately, so a table
    or row that is not an array is dropped without affecting the others.
    """

    def parse_array(json: Column) -> Column:
        return from_json(json, "array<string>")

    def parse_table_rows(table: Column, table_index: Column) -> Column:
        header_rows = lit([shape.header_rows for shape in shapes])[table_index]
        data_columns = lit([shape.data_columns for shape in shapes])[table_index]
        rows = transform(
            transform(parse_array(table), parse_array),
            lambda cells, row_index: struct(
                table_index.alias("table_index"),
                row_index.alias("row_index"),
                parse_dotted_date(trim_space(get(cells, 0))).alias("report_date"),
                F.slice(cells, 2, data_columns).alias("cells"),
            ),
        )
        return F.filter(
            rows,
            lambda row: (row["row_index"] >= header_rows)
            & row["report_date"].isNotNull(),
        )

    tables = transform(F.slice("page.tables", 1, len(shapes)), parse_table_rows)
    return (
        parse_json_pages(files_df, "struct<board: string, tables: array<string>>")
        .filter(isnotnull("page.board"))
        .select(
            *FILE_COLUMNS,
            "page.board",
            prevent_inlining(flatten(array_compact(tables))).alias("rows"),
        )
    )


def parse_integer_cells(cells_column: str) -> Column:
    """Parse cells as integers: `4 817` becomes 4817, a blank 0, and any other text null."""

    def parse_cell(cell: Column) -> Column:
        digits = translate(cell, _THOUSANDS_SEPARATORS, "")
        return when(digits == "", 0).otherwise(parse_integer(digits))

    return transform(cells_column, parse_cell)
