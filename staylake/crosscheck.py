"""DuckDB reference queries that compute expected results independently of the Spark code.

Each statement is stored in the ``sql`` folder next to its Spark query. It references input tables
and other statements by name, and uses ``$macro(column)`` macros for parsing and rounding.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_MACRO_PATTERN = re.compile(r"\$(\w+)\(([\w., ]+)\)")
_TRIM_TEMPLATE = (
    "trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
)
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _parse_integer_sql(text: str, data_type: str) -> str:
    text = _TRIM_TEMPLATE.format(text=text)
    digits = rf"regexp_replace({text}, '^([+-]?)([0-9]*).*', '\10\2')"
    return f"if(regexp_full_match({text}, '{_NUMBER_PATTERN}'), TRY_CAST({digits} AS {data_type}), NULL)"


def _parse_decimal_sql(text: str) -> str:
    text = _TRIM_TEMPLATE.format(text=text)
    pattern = f"{_NUMBER_PATTERN}([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS DOUBLE), NULL)"
    )


def _parse_date_sql(text: str) -> str:
    text = _TRIM_TEMPLATE.format(text=text)
    full_date = (
        f"CASE WHEN {text} LIKE '0000%' THEN NULL"
        f" WHEN regexp_full_match({text}, '[0-9]{{4}}') THEN {text} || '-1-1'"
        f" WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9][0-9]?') THEN {text} || '-1'"
        f" ELSE regexp_extract({text}, '^([0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?)([ T]|$)', 1) END"
    )
    return f"TRY_CAST({full_date} AS DATE)"


def _title_case_sql(text: str) -> str:
    words = f"string_split(trim({text}, ' '), ' ')"
    capitalized = (
        f"list_transform({words}, lambda word: upper(word[1]) || lower(word[2:]))"
    )
    return f"array_to_string({capitalized}, ' ')"


def _mean(value: str, digits: str) -> str:
    """Build SQL for a mean rounded half away from zero. Scaling by 1e9 keeps ties exact."""
    scaled_value = f"TRY_CAST(round({value} * 1e9) AS HUGEINT)"
    total = f"sum({scaled_value})"
    divisor = f"(count({value}) * {10 ** (9 - int(digits))})"
    quotient = (
        f"sign({total}) * ((2 * abs({total}) + {divisor}) // nullif(2 * {divisor}, 0))"
    )
    exact_mean = f"({quotient})::DOUBLE / {10 ** int(digits)}"
    return f"if(count({scaled_value}) = count({value}), {exact_mean}, avg({value}))"


def _haversine_sql(a: str, b: str) -> str:
    """Build SQL for the haversine distance between rows with ``north`` and ``east`` in degrees."""
    lat_term = f"sin(radians({b}.north - {a}.north) / 2) ** 2"
    lon_term = f"sin(radians({b}.east - {a}.east) / 2) ** 2"
    haversine = (
        f"{lat_term} + cos(radians({a}.north)) * cos(radians({b}.north)) * {lon_term}"
    )
    return f"round(2 * 6371000 * asin(sqrt(least(1, {haversine}))))::INTEGER"


_MACROS = {
    "id": lambda text: _parse_integer_sql(text, "BIGINT"),
    "integer": lambda text: _parse_integer_sql(text, "INTEGER"),
    "decimal": _parse_decimal_sql,
    "money": lambda text: _parse_decimal_sql(
        f"replace(replace({text}, '$', ''), ',', '')"
    ),
    "percent": lambda text: _parse_decimal_sql(f"replace({text}, '%', '')"),
    "flag": lambda text: f"CASE {text} WHEN 't' THEN true WHEN 'f' THEN false END",
    "date": _parse_date_sql,
    "title": _title_case_sql,
    "mean": _mean,
    "metres": _haversine_sql,
}


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_sources())


def statement(name: str) -> str:
    """Return the named statement as a self-contained query over the input tables."""
    return compose_sql(_sources()[name])


def compose_sql(sql: str) -> str:
    """Make ``sql`` self-contained by adding its dependencies as CTEs and expanding macros."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_sources()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    if ctes:
        sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"
    return _MACRO_PATTERN.sub(
        lambda match: _MACROS[match[1]](*match[2].split(", ")), sql
    )


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the statements that ``sql`` depends on, in topological order."""
    dependencies: list[str] = []
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in _sources():
            dependencies += [*_resolve_dependencies(_sources()[name]), name]
    return list(dict.fromkeys(dependencies))


@cache
def _sources() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
