"""Decode CRM items by resolving their field ids against the landed lookup feeds.

Administrators can add fields or change their types at any time, so items have no fixed schema.
They are read as one row per field, and field metadata determines how each is decoded at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    from_json,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_values,
    max_by,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    sort_array,
    struct,
    when,
    zip_with,
)

from scanledger.functions.columns import is_true
from scanledger.functions.parsing import parse_integer
from scanledger.functions.text import full_name
from scanledger.operators.joins import lookup_join
from scanledger.operators.ranking import first_per_key
from scanledger.session import write_work_table
from scanledger.sources.landed import (
    LANDING_ORDER,
    feed,
    parse_json_pages,
    explode_page_records,
    quote_fractions,
    unquote_fractions,
)
from scanledger.sources.tables import read_table

# Status field -> ENTITY_ID of the status list used to decode it.
STATUS_FIELDS = {"stageId": "STAGE", "sourceId": "SOURCE"}
USER_TYPES = ("user", "employee")
ENUMERATION = "enumeration"

ITEM_KEYS = ["file_id", "item_index"]

_ITEM_PAGE_SCHEMA = "struct<result: struct<items: array<string>>>"
_FIELD_PAGE_SCHEMA = """struct<result: struct<fields: map<string, struct<
    type: string, isMultiple: boolean, items: array<struct<ID: string, VALUE: string>>>>>>"""
_STATUS_PAGE_SCHEMA = (
    "struct<result: array<struct<ENTITY_ID: string, STATUS_ID: string, NAME: string>>>"
)
_USER_PAGE_SCHEMA = """struct<result: array<struct<
    ID: string, LAST_NAME: string, NAME: string, SECOND_NAME: string>>>"""


def latest_first_order(position_col: str) -> list[Column]:
    """Return sort columns that put the most recently landed version first."""
    return [desc(name) for name in (*LANDING_ORDER, position_col)]


def read_item_pages(landed_files: DataFrame, *feeds: str) -> DataFrame:
    files = feed(landed_files, *feeds).withColumn("body", quote_fractions("body"))
    return parse_json_pages(files, _ITEM_PAGE_SCHEMA)


def is_unreadable() -> Column:
    """Check whether a page from `read_item_pages` is truncated or is an error response."""
    return isnull("page.result")


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Return one row per item, with its JSON text in `record`.

    `item_id` is parsed from either a JSON integer or a string of digits.
    """
    raw_id = get_json_object("record", "$.id")
    numeric_id = from_json("record", "id long")["id"]
    item_id = when(raw_id.rlike(r"\A[0-9]"), parse_integer(raw_id)).otherwise(
        numeric_id
    )
    return (
        explode_page_records(pages, "page.result.items")
        .withColumnRenamed("position", "item_index")
        .filter(col("record").startswith("{"))
        .withColumn("item_id", item_id)
    )


def _read_latest_snapshot(
    landed_files: DataFrame, feed_name: str, schema: str
) -> DataFrame:
    """Return the `result` of the latest readable file in a full-snapshot feed."""
    pages = parse_json_pages(feed(landed_files, feed_name), schema).filter(
        isnotnull("page.result")
    )
    return pages.agg(max_by("page.result", struct(*LANDING_ORDER)).alias("result"))


def _read_field_metadata(landed_files: DataFrame) -> DataFrame:
    fields = _read_latest_snapshot(landed_files, "crm_fields", _FIELD_PAGE_SCHEMA)
    return fields.select(explode("result.fields").alias("field_name", "meta"))


def _build_code_lookup(landed_files: DataFrame) -> DataFrame:
    """Build the (`code_list`, `code`) -> `label` lookup for enumerations, statuses and users."""

    def to_lookup_entries(
        df: DataFrame, code_list: Column, code_col: str, label: Column
    ) -> DataFrame:
        return df.select(
            "*",
            code_list.alias("code_list"),
            col(code_col).alias("code"),
            label.alias("label"),
        ).drop("record")

    def explode_records(path: str) -> Column:
        return posexplode(path).alias("position", "record")

    enum_values = to_lookup_entries(
        _read_field_metadata(landed_files).select(
            "field_name", explode_records("meta.items")
        ),
        concat(lit("field:"), "field_name"),
        "record.ID",
        col("record.VALUE"),
    )
    statuses = to_lookup_entries(
        _read_latest_snapshot(landed_files, "crm_statuses", _STATUS_PAGE_SCHEMA).select(
            explode_records("result")
        ),
        concat(lit("status:"), "record.ENTITY_ID"),
        "record.STATUS_ID",
        col("record.NAME"),
    )
    users = to_lookup_entries(
        explode_page_records(
            parse_json_pages(feed(landed_files, "crm_users"), _USER_PAGE_SCHEMA),
            "page.result",
        ),
        lit("user"),
        "record.ID",
        full_name("record.LAST_NAME", "record.NAME", "record.SECOND_NAME"),
    )
    all_entries = users.unionByName(enum_values, allowMissingColumns=True).unionByName(
        statuses, allowMissingColumns=True
    )
    latest_entries = first_per_key(
        all_entries, ["code_list", "code"], latest_first_order("position")
    )
    return write_work_table(latest_entries.select("code_list", "code", "label"))


def _code_list() -> Column:
    """Return the `code_list` join key used to decode a field, or null for a non-coded field."""
    by_name = (
        when(col("field_name") == name, f"status:{entity}")
        for name, entity in STATUS_FIELDS.items()
    )
    by_type = when(col("type").isin(*USER_TYPES), "user").when(
        col("type") == ENUMERATION, concat(lit("field:"), "field_name")
    )
    return coalesce(*by_name, by_type)


def _extract_field_values(items: DataFrame) -> DataFrame:
    """Return one row per non-null field, with its `values` as an array of strings.

    Fields are parsed as both strings and variants. Variants distinguish real arrays and booleans
    from strings that look like them. Numbers keep their source formatting because
    `read_item_pages` has already quoted the fractional ones.
    """

    def has_type(value: Column, type_name: str) -> Column:
        return schema_of_variant(value).startswith(type_name)

    def format_value(text: Column, variant: Column) -> Column:
        is_boolean = text.isin("true", "false") & has_type(variant, "BOOLEAN")
        boolean_label = when(text == "true", "yes").otherwise("no")
        return when(is_boolean, boolean_label).otherwise(unquote_fractions(text))

    text = col("field.value")
    variant = col("typed")
    array_values = zip_with(
        from_json(text, "array<string>"), variant.cast("array<variant>"), format_value
    )
    is_array = text.startswith("[") & has_type(variant, "ARRAY")
    values = when(is_array, array_values).otherwise(array(format_value(text, variant)))
    fields = arrays_zip(
        map_entries(from_json("record", "map<string, string>")),
        map_values(from_json("record", "map<string, variant>")),
    )
    return (
        items.select(*ITEM_KEYS, inline(fields).alias("field", "typed"))
        .filter(text.isNotNull())
        .select(
            *ITEM_KEYS, col("field.key").alias("field_name"), values.alias("values")
        )
    )


def decode_fields(
    items: DataFrame, landed_files: DataFrame, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per item and non-null field, with its decoded `field_value`.

    Unknown ids pass through unchanged, and arrays are joined with '; ' in their original order.
    Enumeration and user fields not marked `isMultiple` keep only the first element of an array.
    """
    fields = _extract_field_values(items)
    if field_names is not None:
        fields = fields.filter(col("field_name").isin(list(field_names)))
    field_types = _read_field_metadata(landed_files).select(
        "field_name", "meta.type", "meta.isMultiple"
    )
    is_single_valued = col("type").isin(ENUMERATION, *USER_TYPES) & ~is_true(
        "isMultiple"
    )
    values_to_decode = when(is_single_valued, F.slice("values", 1, 1)).otherwise(
        col("values")
    )
    codes = lookup_join(fields, field_types, ["field_name"]).select(
        *ITEM_KEYS,
        "field_name",
        _code_list().alias("code_list"),
        posexplode_outer(values_to_decode).alias("position", "code"),
    )
    element = struct("position", coalesce("label", "code").alias("text"))
    return (
        lookup_join(codes, _build_code_lookup(landed_files), ["code_list", "code"])
        .groupBy(*ITEM_KEYS, "field_name")
        .agg(
            array_join(sort_array(collect_list(element))["text"], "; ").alias(
                "field_value"
            )
        )
    )


def decode_columns(
    items: DataFrame, landed_files: DataFrame, column_to_field: Mapping[str, str]
) -> DataFrame:
    """Return one row per item, with `item_id` and a decoded column per `column_to_field` entry."""
    pivot_exprs = (
        F.max(when(col("field_name") == field, col("field_value"))).alias(name)
        for name, field in column_to_field.items()
    )
    decoded = (
        decode_fields(items, landed_files, list(column_to_field.values()))
        .groupBy(*ITEM_KEYS)
        .agg(*pivot_exprs)
    )
    return items.join(decoded, ITEM_KEYS, "left").select("item_id", *column_to_field)


def crm_items_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every field of every landed appeal and dismissal into readable text."""
    landed_files = read_table(spark, data_dir, "landed_files")
    items = explode_page_items(read_item_pages(landed_files, "appeals", "dismissals"))
    return decode_fields(items, landed_files)
