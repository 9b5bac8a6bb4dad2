"""Tests for the lenient parsers, using fixed cases and fuzzing against Python reference parsers."""

from __future__ import annotations

import math
import re
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from staylake.functions import parsing
from tests.builders import frame
from tests.compare import assert_same_rows

# The malformed values are synthetic test data.
PARSER_CASES = {
    parsing.to_id: {
        "7": 7,
        "07": 7,
        "7.0": 7,
        "\t+7 \n": 7,
        "612345678901234567.9": 612345678901234567,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "6.1e+17": None,
        "#7": None,
        "٧": None,
        "7\x00": None,
    },
    parsing.to_integer: {
        "3.7": 3,
        "-2.9": -2,
        "-.5": 0,
        "5.": 5,
        ".": None,
        "1e3": None,
        "1.2.3": None,
        "2147483648": None,
        "-2147483648": -(2**31),
    },
    parsing.to_decimal: {
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        ".5": 0.5,
        "NaN": math.nan,
        "-Infinity": -math.inf,
        "1,5": None,
        "5d": None,
    },
    parsing.to_money: {
        "$1,234.50": 1234.5,
        "-$5.00": -5.0,
        "£10": None,
        "N/A": None,
        "$": None,
    },
    parsing.to_percent: {"95%": 95.0, "7.5 %": 7.5, "%": None, "N/A": None},
    parsing.to_flag: {"t": True, "f": False, "T": None, " t": None, "true": None},
    parsing.to_date: {
        "2025-03-08": date(2025, 3, 8),
        " 2025-3-8\n": date(2025, 3, 8),
        "2025-03-08T25:61 or so": date(2025, 3, 8),
        "2025": date(2025, 1, 1),
        "2025-03": date(2025, 3, 1),
        "0999-01-02": date(999, 1, 2),
        "2025-02-30": None,
        "2025-03-08x": None,
        "03/08/2025": None,
        "20250308": None,
    },
    parsing.to_string_array: {
        '["Wifi", "Caf\\u00e9"]': ["Wifi", "Café"],
        " [] ": [],
        "[null]": [None],
        '["Wifi", "Po': None,
        '["Wifi"] and more': None,
        '["a"], ["b"]': None,
        "['Wifi']": None,
        '{"a": 1}': None,
        "null": None,
    },
}

_WHITE_SPACE = " \t\n\v\f\r"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _assert_parses(spark, parser, expected: dict) -> None:
    # Without the shuffle Spark would evaluate the parser during planning, not in generated code.
    df = frame(spark, "text string", [(text,) for text in expected]).repartition(1)
    assert_same_rows(df.select("text", parser("text")).collect(), expected.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_return_same_results_with_and_without_ansi_mode(
    spark, settings, read, ansi
):
    settings("spark.sql.ansi.enabled", ansi)
    _assert_parses(
        spark, read, {**PARSER_CASES[read], None: None, "": None, "  ": None}
    )


def _plain_integer(text: str) -> int | None:
    text = text.strip(_WHITE_SPACE)
    if re.fullmatch(_NUMBER_PATTERN, text) and -(2**31) <= int(Decimal(text)) < 2**31:
        return int(Decimal(text))
    return None


def _plain_decimal(text: str) -> float | None:
    text = text.strip(_WHITE_SPACE)
    return (
        float(text)
        if re.fullmatch(f"{_NUMBER_PATTERN}([eE][+-]?[0-9]+)?", text)
        else None
    )


def _plain_date(text: str) -> date | None:
    pattern = r"(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?"
    match = re.fullmatch(pattern, text.strip(_WHITE_SPACE))
    try:
        return date(*map(int, match.groups("1"))) if match else None
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("read", "plain", "model"),
    [
        (parsing.to_integer, _plain_integer, "-214748364.5"),
        (parsing.to_integer, _plain_integer, "365"),
        (parsing.to_decimal, _plain_decimal, "12.5e-3"),
        (parsing.to_date, _plain_date, "2024-02-29"),
        (parsing.to_date, _plain_date, "2025-1-3 10:30"),
    ],
)
def test_parsers_match_python_reference_on_fuzzed_input(spark, read, plain, model):
    rng = Random(model)

    def make_fuzzed_text() -> str:
        text = model
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(text))
            replacement = rng.choice(["", "", *"0129-+.eT \t\n,\x01٣é"])
            text = text[:start] + replacement + text[start + rng.randint(0, 2) :]
        return text

    _assert_parses(
        spark,
        read,
        {text: plain(text) for text in (make_fuzzed_text() for _ in range(5000))},
    )
