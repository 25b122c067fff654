"""CSV export of the warehouse for downstream consumers, with customer PII masked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.csv import format_csv_line
from kickstand.operators.frames import union_all
from kickstand.schema import STAR_TABLES, Table
from kickstand.session import run_concurrently
from kickstand.sources.store import Store
from kickstand.sources.stored import Stored
from kickstand.sources.tables import Source, open_tables

# Masked values are derived from the customer ID only, so they leak no PII and emails stay unique.
PII_MASKS = {
    "first_name": "'Name' || customer_id",
    "last_name": "'Surname' || customer_id",
    "email": "'customer' || customer_id || '@example.com'",
    "phone": "IF(phone IS NULL, NULL, '+34 ' || (customer_id::decimal(20) + 610000000))",
}

# Lines are already serialized, so Spark's CSV writer only adds the header to each file.
_RAW_LINE_CSV_OPTIONS = {
    "header": True,
    "quote": "",
    "sep": "\r",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def masked_csv_export(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export the nine tables as CSV, masking customer names and contact details.

    Each table is written to a directory of UTF-8 files with headers and published as
    ``<table>_csv``, replacing any previous export. Every line can be reloaded: embedded line breaks
    become spaces and fractional seconds are truncated. Returns the data lines read back from the
    output, each with its ``table_name`` and ``row_key``.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    mask_exprs = {name: F.expr(mask_sql) for name, mask_sql in PII_MASKS.items()}
    masked_tables = tables.replace(
        dim_customer=tables["dim_customer"].withColumns(mask_exprs)
    )
    exports = run_concurrently(
        spark,
        lambda name: stage_csv(store, STAR_TABLES[name], masked_tables[name]),
        STAR_TABLES,
    )
    store.publish({f"{name}_csv": export for name, export in exports.items()})
    return union_all(
        export.read(spark)
        .where(F.col("value") != _csv_header(STAR_TABLES[name]))
        .selectExpr(
            f"'{name}' AS table_name",
            "try_cast(substring_index(value, ',', 1) AS bigint) AS row_key",
            "value AS line_text",
        )
        for name, export in exports.items()
    )


def stage_csv(store: Store, table: Table, df: DataFrame) -> Stored:
    """Write a table as CSV files with headers, one per task, and return them as a text table."""
    staging_dir = store.new_folder(f"{table.name}_csv")
    csv_line = F.expr(
        rf"replace(replace({format_csv_line(table.types)}, '\r', ' '), '\n', ' ')"
    )
    df.select(csv_line.alias(_csv_header(table))).write.options(
        **_RAW_LINE_CSV_OPTIONS
    ).csv(staging_dir)
    return Stored([staging_dir], {"value": "string"}, "text")


def _csv_header(table: Table) -> str:
    return ",".join(table.columns)
