"""CSV deliveries: full exports of the star schema, one file with a header per table.

Deliveries are represented as *lines*: rows of ``delivery_id``, ``table_name`` and ``line_text``,
read either from files or from the ``csv_lines`` table. There are no multiline records, so files of
any size are splittable. Any subset of tables is read in a single scan, where the filter on
``table_name`` prunes the partitions or row groups of the other tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions import csv
from kickstand.functions.literals import parse_literal
from kickstand.operators.frames import create_small_dataframe, union_all
from kickstand.schema import STAR_TABLES, Table
from kickstand.sources.files import FileSystem

LINE_COLUMNS = ["delivery_id", "table_name", "line_text"]
REJECT_COLUMNS = ["delivery_id", "table_name", "reason", "column_name", "line_text"]

# Gzip files are not splittable, so cap the number of records per file.
GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "100000"}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or directory with the table's schema. A malformed line raises an error."""
    error_message_sql = "concat_ws(' ', 'Unreadable line, at fault:', reason, column_name, 'in', line_text)"
    parsed_df = parse_lines(
        _read_file_lines(spark, path, table.name, delivery_id=1), table
    )
    return parsed_df.where(
        f"assert_true(reason IS NULL, {error_message_sql}) IS NULL"
    ).select(table.columns)


def read_export(spark: SparkSession, folder: str, delivery_id: int) -> DataFrame:
    """Read the lines of one delivery from a directory of nine ``<table>.csv`` files."""
    return union_all(
        _read_file_lines(spark, f"{folder}/{name}.csv", name, delivery_id)
        for name in STAR_TABLES
    )


def write_to_landing_zone(
    lines: DataFrame, folder: str, tables: Iterable[str] = STAR_TABLES, **options: str
) -> DataFrame:
    """Write lines as UTF-8 CSV files partitioned by table and delivery, and read them back.

    The files are the raw record of what was delivered, and later reads of one table or delivery
    benefit from partition pruning. ``options`` are passed to Spark's text writer.
    """
    # Readers strip a byte order mark at the start of a file; prepend an empty line to preserve it.
    line_text = F.col("line_text")
    line_text = F.when(
        line_text.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), line_text)
    ).otherwise(line_text)
    selected_df = lines.where(F.col("table_name").isin(*tables)).select(LINE_COLUMNS)
    writer = selected_df.withColumn("line_text", line_text).write.options(**options)
    writer.partitionBy("table_name", "delivery_id").text(folder)

    spark = lines.sparkSession
    if not any(
        name.startswith("table_name=")
        for name in FileSystem(spark, folder).names_in(folder)
    ):
        return selected_df.limit(0)
    reader = spark.read.schema(
        "line_text string, table_name string, delivery_id bigint"
    )
    return reader.text(folder, lineSep="\n").select(LINE_COLUMNS)


def get_delivery_ids(lines: DataFrame) -> list[int]:
    """Return the distinct delivery IDs in ascending order, including those with no data lines."""
    return sorted(
        row.delivery_id for row in lines.select("delivery_id").distinct().collect()
    )


def build_delivery_scopes(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    """Build one row per ``delivery_id``, used to audit each delivery independently."""
    return create_small_dataframe(
        spark, [(delivery_id,) for delivery_id in ids], "delivery_id bigint"
    )


def build_delivery_table_grid(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    """Build one row per ``delivery_id`` and ``table_name``, so reports can include zero counts."""
    return build_delivery_scopes(spark, ids).withColumn(
        "table_name", F.explode(F.lit(list(STAR_TABLES)))
    )


def delivered_rows(lines: DataFrame, *tables: Table) -> DataFrame:
    """Parse the tables' well-formed lines into typed rows, keeping duplicates.

    The result has ``delivery_id``, ``table_name`` and the union of the tables' columns. Columns
    that don't belong to a row's table are null.
    """
    return (
        lines.where(
            f"{_is_data_line(tables)} AND {_case_by_table_sql(tables, _is_parseable)}"
        )
        .selectExpr(
            "delivery_id", "table_name", f"{csv.split_fields('line_text')} AS fields"
        )
        .selectExpr("delivery_id", "table_name", *_typed_columns(tables))
    )


def parse_lines(lines: DataFrame, *tables: Table) -> DataFrame:
    """Parse all of the tables' data lines into typed columns, which are null for malformed lines.

    ``reason`` is null for a well-formed line, and otherwise ``quoting``, ``field_count`` or
    ``value``. For ``value``, ``column_name`` is the first column that failed to parse.
    """
    expected_field_count = _case_by_table_sql(
        tables, lambda table: str(len(table.fields))
    )
    reason_sql = f"""CASE
        WHEN {_case_by_table_sql(tables, _is_parseable)} THEN NULL
        WHEN NOT {csv.has_valid_quoting("line_text")} THEN 'quoting'
        WHEN {csv.field_count("line_text")} <> {expected_field_count} THEN 'field_count'
        ELSE 'value'
    END"""
    return (
        lines.where(_is_data_line(tables))
        .selectExpr("*", f"{reason_sql} AS reason")
        .selectExpr(
            "*",
            f"IF(reason = 'value', {_case_by_table_sql(tables, _first_invalid_column_sql)}, NULL) AS column_name",
            f"IF(reason IS NULL, {csv.split_fields('line_text')}, NULL) AS fields",
        )
        .selectExpr("* EXCEPT (fields)", *_typed_columns(tables))
    )


def primary_key_sql(tables: Sequence[Table]) -> str:
    """Return SQL that selects each row's primary key from the ``delivered_rows`` of these tables."""
    return _case_by_table_sql(tables, lambda table: table.key)


def _read_file_lines(
    spark: SparkSession, path: str, name: str, delivery_id: int
) -> DataFrame:
    return spark.read.text(path).selectExpr(
        f"{delivery_id:d}L AS delivery_id",
        f"'{name}' AS table_name",
        "value AS line_text",
    )


def _case_by_table_sql(
    tables: Sequence[Table], build_expr: Callable[[Table], str | None]
) -> str:
    """Return SQL that picks an expression by ``table_name``; null for tables without one."""
    if len(tables) == 1:
        return build_expr(tables[0])
    cases = [
        f"WHEN '{table.name}' THEN {expr}"
        for table in tables
        if (expr := build_expr(table))
    ]
    return f"CASE table_name {' '.join(cases)} END"


def _is_data_line(tables: Sequence[Table]) -> str:
    """Return a SQL predicate that excludes null, empty and header lines anywhere in the input."""
    table_names = ", ".join(f"'{table.name}'" for table in tables)
    header = _case_by_table_sql(tables, lambda table: f"'{','.join(table.columns)}'")
    return f"table_name IN ({table_names}) AND line_text NOT IN ('', {header})"


def _is_parseable(table: Table) -> str:
    return csv.is_parsable_line("line_text", list(table.types.values()))


def _first_invalid_column_sql(table: Table) -> str:
    parsable_count = csv.parsable_field_count("line_text", list(table.types.values()))
    return f"get(array{tuple(table.columns)}, {parsable_count})"


def _typed_columns(tables: Sequence[Table]) -> list[str]:
    def raw_field_sql(name: str) -> str:
        def column_index(table: Table) -> str | None:
            return str(table.columns.index(name)) if name in table.columns else None

        return f"get(fields, {_case_by_table_sql(tables, column_index)})"

    column_types = {
        field.name: field.type for table in tables for field in table.fields
    }
    return [
        f"{parse_literal(raw_field_sql(name), column_types[name])} AS {name}"
        for name in column_types
    ]
