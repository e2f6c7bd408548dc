"""Cleaning and normalisation of free text and manually entered study numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    upper,
)

from scanledger.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Uppercase and lowercase Cyrillic A, homoglyphs of the Latin study number prefix.
CYRILLIC_A = "\u0410\u0430"

# Study number formats as entered in chat messages and as stored in the registry.
ENTERED_STUDY_NUMBER_PATTERN = rf"\A[Aa{CYRILLIC_A}]?[0-9]{{4,20}}\z"
STORED_STUDY_NUMBER_PATTERN = r"\A[A-Za-z][0-9]{5,}\z"


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter predicate that excludes null and empty strings."""
    return as_column(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def trim_space(text: ColumnOrName) -> Column:
    """Trim all Unicode whitespace, including non-breaking spaces and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def clean_comment(text: ColumnOrName) -> Column:
    """Sanitise a comment for a single cell: remove double quotes, collapse and trim whitespace."""
    unquoted = replace(text, lit('"'))
    return trim(regexp_replace(unquoted, r"\p{IsWhite_Space}+", " "))


def full_name(*parts: ColumnOrName) -> Column:
    """Join the non-empty name parts with spaces, or return null if there are none."""
    return empty_to_null(concat_ws(" ", *(empty_to_null(part) for part in parts)))


def normalise_study_number(text: ColumnOrName) -> Column:
    """Convert a study number to its stored format (` 12 345 ` to `A12345`), or null if invalid."""
    compact = translate(text, CYRILLIC_A + WHITE_SPACE, "AA")
    prefixed = regexp_replace(compact, r"\A(?=[0-9])", "A")
    return empty_to_null(
        upper(regexp_extract(prefixed, STORED_STUDY_NUMBER_PATTERN, 0))
    )


def study_number_tokens(text: ColumnOrName) -> Column:
    """Extract the distinct raw study numbers from a message, in order of appearance."""
    words = split(text, r"[,\p{IsWhite_Space}]+")
    return array_distinct(
        F.filter(words, lambda word: word.rlike(ENTERED_STUDY_NUMBER_PATTERN))
    )
