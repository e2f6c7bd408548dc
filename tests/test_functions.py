"""Table-driven tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from scanledger.functions import formatting, numbers, parsing, text, times
from scanledger.run import Run
from tests.support.tables import at, evaluate_column_function

NBSP = "\N{NO-BREAK SPACE}"
CYRILLIC_A = "\N{CYRILLIC SMALL LETTER A}"
NOON = at("2026-06-30 12:00")

EXAMPLES = {
    "clean_comment": (
        text.clean_comment,
        "string",
        {
            f' a "b"{NBSP}\r\n c ': "a b c",
            'x " y': "x y",
            '"" ': "",
            "'\\": "'\\",
            None: None,
        },
    ),
    "trim_space": (
        text.trim_space,
        "string",
        {f"{NBSP}\n a  b\N{EM SPACE}": "a  b", " ": ""},
    ),
    "normalise_study_number": (
        text.normalise_study_number,
        "string",
        {
            f" 12{NBSP}345 ": "A12345",
            f"{CYRILLIC_A}12345": "A12345",
            "b12345": "B12345",
            "A12345": "A12345",
            "1234": None,
            "AB12345": None,
            "\N{ARABIC-INDIC DIGIT ONE}" * 5: None,
            "": None,
            None: None,
        },
    ),
    "study_number_tokens": (
        text.study_number_tokens,
        "string",
        {
            "1234, A5678 12 1234": ["1234", "A5678"],
            f"a1234{NBSP}B1234 {'1' * 21}": ["a1234"],
        },
    ),
    "parse_integer": (
        lambda value: parsing.parse_integer(value, "int"),
        "string",
        {"007": 7, "-3": -3, " 3": None, "3\n": None, "3.0": None, str(2**31): None},
    ),
    "parse_iso_time": (
        lambda value: parsing.parse_time(value, parsing.ISO_TIME),
        "string",
        {
            "2026-06-30 12:00:00": NOON,
            "2026-06-30T15:00:00.999+03:00": NOON,
            "2026-06-30T11:30:00-00:30": NOON,
            "2026-06-30T11:59:60.5Z": at("2026-06-30 11:59:59"),
            "2026-03-08T02:30:00": at("2026-03-08 02:30"),
            "2026-06-30T11:60:00": None,
            "2026-02-30T10:00:00": None,
            "2026-06-30T12:00:00+0300": None,
            "2026-06-30T12:00:00+99999999999": None,
            "2026-06-30": None,
        },
    ),
    "written_date": (
        parsing.written_date,
        "string",
        {
            "2026-01-01T00:30:00+03:00": date(2026, 1, 1),
            "2026-01-01": date(2026, 1, 1),
            "2026-01-01T25:00": None,
            "2026-1-1": None,
        },
    ),
    "parse_dotted_date": (
        parsing.parse_dotted_date,
        "string",
        {
            "29.02.2024": date(2024, 2, 29),
            "29.02.2026": None,
            "1.7.2026": None,
            "Total": None,
        },
    ),
    "format_duration": (
        formatting.format_duration,
        "double",
        {
            2.5: "0:00:02",
            3.5: "0:00:04",
            -61: "-0:01:01",
            90_000: "25:00:00",
            None: None,
        },
    ),
    "format_padded_duration": (
        lambda value: formatting.format_duration(value, hour_digits=2),
        "long",
        {0: "00:00:00", 123 * 3600 + 5: "123:00:05"},
    ),
    "format_figure": (
        formatting.format_figure,
        "double",
        {
            3801: "3 801,00",
            -1234567.891: "-1 234 567,89",
            2.675: "2,68",
            2.6650000001: "2,66",
            -0.001: "0,00",
            float("nan"): "—",
            float("-inf"): "—",
            None: "—",
        },
    ),
    "format_percent": (
        formatting.format_percent,
        "double",
        {1.7441: "174,41%", None: "—"},
    ),
    "rounded_ratio": (
        lambda value: numbers.rounded_ratio(lit(107), value, 2),
        "long",
        {40: 2.68, 8: 13.38, 200: 0.54, 856: 0.12, 0: None},
    ),
    "hours_between": (
        lambda value: times.hours_between(value, times.instant(NOON)),
        "timestamp_ntz",
        {
            at("2026-06-29 12:00:00.5"): 23,
            at("2026-06-29 12:00"): 24,
            at("2026-06-30 13:59"): -1,
        },
    ),
    "minute_boundaries": (
        lambda value: times.minute_boundaries(value, times.instant(NOON)),
        "timestamp_ntz",
        {
            at("2026-06-30 11:59:59"): 1,
            at("2026-06-30 12:00:59"): 0,
            at("2026-06-30 12:01"): -1,
        },
    ),
    "floor_time": (
        lambda value: times.floor_time(value, timedelta(minutes=20)),
        "timestamp_ntz",
        {
            at("2026-03-08 02:39:59.9"): at("2026-03-08 02:20"),
            at("1969-12-31 23:59:59.5"): at("1969-12-31 23:40"),
        },
    ),
    "time_slot": (
        lambda value: times.time_slot(value, 20),
        "timestamp_ntz",
        {at("2026-06-30 06:39:59"): "06:20", at("2026-06-30"): "00:00"},
    ),
    "iso_year": (
        times.iso_year,
        "date",
        {date(2025, 12, 29): 2026, date(2027, 1, 3): 2026},
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_column_function_returns_expected_values(spark, name):
    function, data_type, examples = EXAMPLES[name]
    assert evaluate_column_function(spark, function, data_type, examples) == list(
        examples.values()
    )


def test_run_date_uses_local_timezone():
    assert Run(at("2026-06-30 20:59:59")).today == date(2026, 6, 30)
    assert Run(at("2026-06-30 21:00")).today == date(2026, 7, 1)


@pytest.mark.parametrize(
    "now, months, first, last",
    [
        ("2026-07-01", 3, "2026-04-01", "2026-06-30"),
        ("2026-06-30", 6, "2025-07-01", "2025-12-31"),
        ("2026-01-15", 3, "2025-10-01", "2025-12-31"),
    ],
)
def test_last_full_period(now, months, first, last):
    assert Run(at(now)).last_full_period(months) == (at(first).date(), at(last).date())
