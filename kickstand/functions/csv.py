"""SQL expressions for strictly validating, parsing and formatting a CSV line.

A field either contains no commas or double quotes, or is fully enclosed in double quotes with
embedded quotes doubled. Spark's CSV reader silently repairs malformed lines, such as one truncated
inside a quoted field, so lines are matched against regexes for the declared column types instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from kickstand.functions.literals import literal_forms, format_literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields. A comma is
# appended to the line before matching so that every field ends with a delimiter.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'[^,"]*+'
_ANY_FIELD = f'(?>{_UNQUOTED_FIELD},|"{_QUOTED_CONTENT}",)'
_FIELD_CONTENT = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+,'


def _typed_field_pattern(sql_type: str) -> str:
    if sql_type == "string":
        return _ANY_FIELD
    patterns = [*literal_forms(sql_type), ""]
    unquoted = "|".join(f"{pattern}," for pattern in patterns)
    quoted = "|".join(patterns)
    return f'(?>{unquoted}|"(?:{quoted})",)'


def is_parsable_line(line: str, types: Sequence[str]) -> str:
    """Return SQL that checks the line has one field per type, each empty or a valid literal."""
    return rf"({line} || ',') RLIKE r'\A{''.join(map(_typed_field_pattern, types))}\z'"


def has_valid_quoting(line: str) -> str:
    return rf"({line} || ',') RLIKE r'\A{_ANY_FIELD}*+\z'"


def split_fields(line: str) -> str:
    """Return SQL that splits a validly quoted line into unquoted fields. Empty fields are null."""
    raw_fields = f"regexp_extract_all({line} || ',', r'{_FIELD_CONTENT}')"
    unescaped = f"""transform({raw_fields}, text -> replace(text, '""', '"'))"""
    fields = f"""IF(contains({line}, '"'), {unescaped}, split({line}, ','))"""
    return f"transform({fields}, text -> IF(text = '', NULL, text))"


def field_count(line: str) -> str:
    """Return SQL that counts the fields in a validly quoted line."""
    return f"regexp_count({line} || ',', r'{_ANY_FIELD}')"


def parsable_field_count(line: str, types: Sequence[str]) -> str:
    """Return SQL that counts the leading fields before the first unparsable one."""
    prefix_pattern = "".join(
        f"(?:{_typed_field_pattern(sql_type)}" for sql_type in types
    ) + ")?" * len(types)
    prefix = rf"regexp_extract({line} || ',', r'\A{prefix_pattern}', 0)"
    return f"regexp_count({prefix}, r'{_ANY_FIELD}')"


def format_csv_line(types: Mapping[str, str]) -> str:
    """Return SQL that formats a row as CSV, with minimal quoting and nulls as empty fields."""

    def format_field(name: str, sql_type: str) -> str:
        if sql_type != "string":
            return format_literal(name, sql_type)
        return f"""IF({name} RLIKE '[,"]', '"' || replace({name}, '"', '""') || '"', {name})"""

    fields = ", ".join(
        f"coalesce({format_field(*column)}, '')" for column in types.items()
    )
    return f"concat_ws(',', {fields})"
