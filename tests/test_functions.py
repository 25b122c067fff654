"""Test column expressions against plain Python references. Malformed literals are synthetic."""

from __future__ import annotations

import itertools
import math
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from kickstand.functions import csv
from kickstand.functions.arithmetic import mean, safe_divide
from kickstand.functions.dates import key_to_date
from kickstand.functions.literals import is_invalid_literal, parse_literal
from kickstand.operators.frames import create_small_dataframe
from kickstand.sources.calendar import build_calendar
from tests.awkward import EDGE_CASE_LITERALS
from tests.comparing import rows

UNREADABLE = "unreadable"


def round_to_cents(value: Fraction) -> Decimal:
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents) / 100


def test_safe_divide_rounds_exact_quotient_once(spark):
    rng = Random(0)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(1, 40))
        for _ in range(500)
    ]
    pairs += [(Decimal("0.03"), 2), (Decimal("-0.03"), 2), (Decimal("0.03"), -2)]
    pairs += [(Decimal(10**15), 2 * 10**17 + 1), (Decimal("100.00"), 20001)]
    pairs += [(Decimal("99999999999999999999.99"), 7)]
    df = create_small_dataframe(spark, pairs, "a decimal(22,2), b bigint")
    actual = rows(df.select(safe_divide(F.col("a"), F.col("b"), digits=22)))
    assert actual == [(round_to_cents(Fraction(a) / b),) for a, b in pairs]


def test_mean_of_empty_input_is_null(spark):
    assert rows(spark.range(0).agg(mean("id"))) == [(None,)]


def parse_expected_value(text: str, sql_type: str):
    bits = {"smallint": 15, "int": 31, "bigint": 63}.get(sql_type)
    if bits and re.fullmatch(r"-?[0-9]+(\.0+)?", text):
        number = int(text.partition(".")[0])
        return number if -(2**bits) <= number < 2**bits else UNREADABLE
    if sql_type.startswith("decimal") and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        amount = round_to_cents(Fraction(text))
        return amount if abs(amount) < 10 ** (int(sql_type[8:10]) - 2) else UNREADABLE
    if sql_type == "boolean":
        return {"True": True, "False": False}.get(text, UNREADABLE)
    if python_type := {"date": date, "timestamp_ntz": datetime}.get(sql_type):
        try:
            parsed = python_type.fromisoformat(text)
        except ValueError:
            return UNREADABLE
        return parsed if str(parsed)[:19] == text else UNREADABLE
    return UNREADABLE


def candidate_literals() -> list[str]:
    limits = [2**15, 2**31, 2**63, 10**8, 10**10]
    offsets = [sign * 10**power for sign in (-1, 0, 1) for power in range(19)]
    integers = {abs(limit + offset) for limit in limits for offset in offsets}
    fractions = ["", ".0", ".000", ".994", ".995", ".99" + "4" + "9" * 50]
    numbers = itertools.product(["", "-"], ["", "00"], map(str, integers), fractions)
    years = ["0000", "0004", "1900", "2000", "2023", "2024", "2096", "2100", "9999"]
    dates = [
        f"{y}-{m:02}-{d:02}"
        for y in years
        for m in range(14)
        for d in (0, 1, *range(28, 33))
    ]
    times = [
        "00:00:00",
        "23:59:59",
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "1:00:00",
        "12:00:00.5",
    ]
    timestamps = map(
        "".join, itertools.product(["2024-02-29", "2025-02-29"], " T", times)
    )
    return [
        *EDGE_CASE_LITERALS,
        "1\n",
        "False",
        *map("".join, numbers),
        *dates,
        *timestamps,
    ]


@pytest.mark.parametrize(
    "sql_type",
    "smallint int bigint decimal(10,2) decimal(12,2) boolean date timestamp_ntz".split(),
)
def test_literals_parse_exactly_within_type_bounds(spark, sql_type):
    texts = candidate_literals()
    df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).selectExpr(
        f"{is_invalid_literal('text', sql_type)} AS bad",
        f"IF(bad, NULL, {parse_literal('text', sql_type)}) AS value",
    )
    actual = {
        text: UNREADABLE if bad else value
        for text, (bad, value) in zip(texts, rows(df))
    }
    assert actual == {text: parse_expected_value(text, sql_type) for text in texts}


def test_split_fields_round_trips_all_short_lines(spark):
    contents = [
        "".join(c) for size in range(7) for c in itertools.product('a,"', repeat=size)
    ]
    encodings = {'"' + text.replace('"', '""') + '"': text for text in contents}
    encodings |= {text: text for text in contents if set(text) <= {"a"}}
    encodings = {
        encoded: text for encoded, text in encodings.items() if len(encoded) <= 6
    }
    valid_lines, new_lines = {}, {
        encoded: [text] for encoded, text in encodings.items()
    }
    while new_lines:
        valid_lines |= new_lines
        new_lines = {
            f"{line},{encoded}": [*fields, text]
            for line, fields in new_lines.items()
            for encoded, text in encodings.items()
            if len(line) + len(encoded) < 6
        }

    df = create_small_dataframe(spark, [(line,) for line in contents], "line string")
    parsed_df = df.where(csv.has_valid_quoting("line")).selectExpr(
        "line", csv.split_fields("line")
    )
    expected = {
        line: [text or None for text in fields] for line, fields in valid_lines.items()
    }
    assert dict(rows(parsed_df)) == expected


def test_long_quoted_field_is_not_truncated(spark):
    line = '7,"' + 'say ""hi"", ' * 100_000 + '"'
    df = create_small_dataframe(spark, [(line,)], "line string")
    valid_df = df.where(csv.is_parsable_line("line", ["int", "string"]))
    assert rows(valid_df.selectExpr(csv.split_fields("line"))) == [
        (["7", 'say "hi", ' * 100_000],)
    ]


def test_key_to_date_accepts_only_valid_yyyymmdd_keys(spark):
    expected = {20240229: date(2024, 2, 29), 10000101: date(1000, 1, 1)}
    expected |= dict.fromkeys(
        [20230229, 20241301, 20240100, 2024011, 120240101, -20240101, 0]
    )
    keys_df = create_small_dataframe(spark, [(key,) for key in expected], "key bigint")
    assert dict(rows(keys_df.select("key", key_to_date("key")))) == expected


def test_calendar_includes_day_skipped_by_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    assert rows(build_calendar(session, date(2011, 12, 30), date(2011, 12, 31))) == [
        (20111230, date(2011, 12, 30), 30, 12, 2011, "Friday", "December", False),
        (20111231, date(2011, 12, 31), 31, 12, 2011, "Saturday", "December", True),
    ]
