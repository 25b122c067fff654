"""Strict parsing and formatting of typed values as text.

Spark's casts are lenient in ways that would corrupt a load: they trim whitespace and accept
``yes`` as true and ``2025-1`` as a date, yet reject an id that a spreadsheet exported as ``2.0``.
The regexes here match exactly the valid literals of each type, including its range limits.
Validation therefore needs no cast, and only the columns that a job uses are converted.

The functions build SQL strings so that all of a table's expressions reach Spark in one call
instead of thousands.
"""

from __future__ import annotations

import re
from functools import cache

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}

_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_NON_LEAP_MONTH_DAY = (
    r"(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_DATE = rf"(?!0000)(?:\d{{4}}-{_NON_LEAP_MONTH_DAY}|{_LEAP_YEAR}-02-29)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _integer_range_pattern(limit: int) -> str:
    """Build a regex for the integers from 0 to ``limit`` inclusive, allowing leading zeros."""
    digits = str(limit)
    shorter_pattern = rf"\d{{1,{len(digits) - 1}}}"
    same_length_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"


@cache
def literal_forms(sql_type: str) -> list[str]:
    """Return regexes that together match the valid literals of a non-string type.

    For numeric types, a fast-path pattern for common small values precedes the exact pattern.
    """
    if bits := _INTEGER_BITS.get(sql_type):
        limit = 2 ** (bits - 1)
        fast_path = rf"\d{{1,{len(str(limit)) - 1}}}+"
        return [
            fast_path,
            rf"(?:-?{_integer_range_pattern(limit - 1)}|-0*+{limit})(?:\.0++)?",
        ]
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type):
        scale = int(decimal_match[2])
        integer_digits = int(decimal_match[1]) - scale
        fast_path = rf"\d{{1,{integer_digits - 1}}}+(?:\.\d++)?+"
        rounding_overflow = rf"0*+9{{{integer_digits}}}\.9{{{scale}}}[5-9]"
        return [
            fast_path,
            rf"-?(?!{rounding_overflow})0*\d{{1,{integer_digits}}}+(?:\.\d++)?",
        ]
    patterns = {
        "boolean": ["True", "False"],
        "date": [_DATE],
        "timestamp_ntz": [f"{_DATE} {_TIME}"],
    }
    return patterns[sql_type]


def is_invalid_literal(text: str, sql_type: str) -> str:
    """Return SQL that is true if ``text`` is neither null nor a valid literal of the type."""
    if sql_type == "string":
        return "false"
    return rf"{text} NOT RLIKE r'\A(?:{'|'.join(literal_forms(sql_type))})\z'"


def parse_literal(text: str, sql_type: str) -> str:
    """Return SQL that casts a valid literal to its type. Decimals are rounded using HALF_UP."""
    cast_input = (
        f"substring_index({text}, '.', 1)" if sql_type in _INTEGER_BITS else text
    )
    return f"try_cast({cast_input} AS {sql_type})"


def format_literal(value: str, sql_type: str) -> str:
    """Return SQL that formats ``value`` as a literal. Fractional seconds are truncated."""
    if sql_type == "boolean":
        return f"initcap(CAST({value} AS string))"
    if sql_type == "timestamp_ntz":
        return f"substring_index(CAST({value} AS string), '.', 1)"
    return f"CAST({value} AS string)"
