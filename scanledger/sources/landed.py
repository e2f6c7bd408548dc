"""Files landed by upstream systems: one row per file, with its content in `body` or `raw_bytes`."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timezone,
    explode,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    to_utc_timestamp,
    try_parse_json,
    when,
    xxhash64,
)

from scanledger.functions.columns import ColumnOrName, prevent_inlining
from scanledger.session import configure_session
from scanledger.sources.tables import ALL_FILES_OPTIONS, repartition_for_parsing

log = logging.getLogger(__name__)

LANDING_ORDER = ("landed_at", "file_id")
FILE_COLUMNS = ("file_id", "file_path", "landed_at")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# The patterns match JSON up to the next number that is not a plain integer, and that number.
# The marker is a Unicode noncharacter.
_UP_TO_FRACTION_PATTERN = (
    r'(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!-0)-?[0-9]++(?![.eE]))*+'
)
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NUMBER_MARKER = "\ufdd0"


def feed(df: DataFrame, *feed_names: str) -> DataFrame:
    """Filter a multi-feed DataFrame to the given feeds."""
    return df.filter(col("feed").isin(*feed_names))


def read_folder(
    spark: SparkSession, folder: str, feed_name: str, as_text: bool
) -> DataFrame:
    """Read a folder recursively into the `landed_files` schema, as UTF-8 text or as bytes."""
    reader = (
        configure_session(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    return _to_landed_files(reader.load(folder), feed_name, as_text)


def stream_folder(
    spark: SparkSession,
    folder: str,
    feed_name: str,
    as_text: bool,
    files_per_batch: int = 10,
) -> DataFrame:
    """Stream each file once, in `read_folder` format, at most `files_per_batch` per micro-batch."""
    reader = (
        configure_session(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            **ALL_FILES_OPTIONS,
        )
    )
    return _to_landed_files(reader.load(folder), feed_name, as_text)


def file_id(path: ColumnOrName) -> Column:
    """Derive a file's id from its name if that is numeric, otherwise from a hash of its path."""
    numeric_id = regexp_extract(path, r"/(-?[0-9]+)(?:\.[^/.]*)?\z", 1).try_cast("long")
    return coalesce(numeric_id, xxhash64(path))


def _to_landed_files(files_df: DataFrame, feed_name: str, as_text: bool) -> DataFrame:
    modified_at = to_utc_timestamp("modificationTime", current_timezone()).cast(
        "timestamp_ntz"
    )
    return files_df.select(
        file_id("path").alias("file_id"),
        lit(feed_name).alias("feed"),
        col("path").alias("file_path"),
        modified_at.alias("landed_at"),
        when(lit(as_text), col("content").cast("string")).alias("body"),
        when(~lit(as_text), col("content")).alias("raw_bytes"),
    )


def with_parsed_json(
    df: DataFrame,
    output_column: str,
    text: ColumnOrName,
    schema: str,
    single_quotes: bool = False,
) -> DataFrame:
    """Add `output_column`: `text` parsed as `schema`, or null unless it is one complete document.

    Spark's parser ignores trailing text, so the document is wrapped and accepted only if the parser
    reaches the sentinel field after it. It must also parse as a one-element array, which rules out
    trailing keys. The parser continues after an error. That is desirable for type mismatches, so
    the few documents flagged as corrupt are revalidated with a strict parser.
    """
    wrapped = concat(lit('{"document":'), text, lit(',"complete":true}'))
    options = {
        "allowSingleQuotes": str(single_quotes),
        "columnNameOfCorruptRecord": "doubtful",
    }
    parsed = from_json(
        wrapped, f"document {schema}, complete boolean, doubtful string", options
    )
    is_well_formed = isnull("_parsed.doubtful") | isnotnull(
        try_parse_json("_parsed.doubtful")
    )
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    is_valid = col("_parsed.complete") & is_single_value & is_well_formed
    return (
        df.withColumn("_parsed", prevent_inlining(parsed))
        .withColumn(
            output_column, prevent_inlining(when(is_valid, col("_parsed.document")))
        )
        .drop("_parsed")
    )


def parse_json_pages(files_df: DataFrame, schema: str) -> DataFrame:
    """Parse each file into `page`, which is null if the JSON is truncated or of the wrong shape."""
    bodies_df = repartition_for_parsing(files_df.select(*FILE_COLUMNS, "body"))
    return with_parsed_json(bodies_df, "page", "body", schema).drop("body")


def explode_page_records(pages_df: DataFrame, array_path: str) -> DataFrame:
    """Explode `array_path` into one row per `record`, with its 0-based `position` in the page."""
    return pages_df.select(
        *FILE_COLUMNS, posexplode(array_path).alias("position", "record")
    )


def quote_fractions(json: ColumnOrName) -> Column:
    """Quote numbers that a parser would reformat, such as `1.50`, as marker-prefixed strings."""
    return regexp_replace(
        json,
        rf"\G({_UP_TO_FRACTION_PATTERN})({_NUMBER_PATTERN})",
        f'$1"{_NUMBER_MARKER}$2"',
    )


def unquote_fractions(value: Column) -> Column:
    """Undo `quote_fractions` in a value that was read as text."""
    return regexp_replace(value, f'\\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1")


def parse_json_lines(files_df: DataFrame, schema: str) -> DataFrame:
    """Parse each non-blank line into a `record`, which is null if the line is not a JSON object."""
    lines_df = files_df.select(
        *FILE_COLUMNS, explode(split("body", "\n")).alias("line")
    )
    lines_df = repartition_for_parsing(lines_df.filter(col("line").rlike(r"\S")))
    return with_parsed_json(lines_df, "record", "line", schema).drop("line")


def log_rejects(rejected_df: DataFrame, description: str) -> int:
    """Log the number of rejected rows with an example file path, and return the count."""
    count, example_path = rejected_df.agg(F.count("*"), F.min("file_path")).first()
    if count:
        log.warning(
            "skipped %d %s, for example in %s", count, description, example_path
        )
    return count
