"""Column-level data profiling for exploring the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.literals import format_literal
from kickstand.operators.frames import create_small_dataframe, union_all
from kickstand.schema import STAR_TABLES, Table, to_ddl
from kickstand.session import run_concurrently, with_settings
from kickstand.sources.tables import Source, Tables, open_tables

# (encode, decode) SQL templates that convert each non-string type to and from an order-preserving
# bigint. All columns can then be aggregated together, and only the few results need formatting.
_EPOCH = "timestamp_ntz'1970-01-01'"
_NUMERIC_CONVERSIONS = {
    "boolean": ("bigint({})", "boolean({})"),
    "date": ("bigint(unix_date({}))", "date_from_unix_date({})"),
    "decimal": ("bigint({} * 100)", "({} * 0.01)"),
    "timestamp_ntz": (
        f"timestampdiff(MICROSECOND, {_EPOCH}, {{}})",
        f"timestampadd(MICROSECOND, {{}}, {_EPOCH})",
    ),
    **dict.fromkeys(("smallint", "int", "bigint"), ("bigint({})", "{}")),
}

_COLUMNS = [
    (table.name, field.name) for table in STAR_TABLES.values() for field in table.fields
]

# A task keeps every distinct value it counts in memory, at about ten times the shuffle size. To
# bound this, scale the partition count with the cell count and cap the coalesced partition size.
CELLS_PER_PARTITION = 2_000_000
BYTES_PER_TASK = 8 * 2**20


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each warehouse column: null and distinct counts, range and most frequent value.

    Counts are exact, and values are compared in their native type's order before being formatted
    as in a CSV file. Ties for the most frequent value go to the lowest. Each column is read once,
    in a separate scan, so a task holds values from only one column. Values are pre-aggregated
    before the single large shuffle, so a hot value doesn't cause skew.
    """
    tables = open_tables(spark, source)
    cells = union_all(
        tables[name].selectExpr(*_unpivot_column_sql(STAR_TABLES[name], column))
        for name, column in _COLUMNS
    )
    value_sql = "IF(number IS NULL AND text IS NULL, NULL, struct(number, text))"
    stats = (
        with_settings(cells, _bounded_partition_settings(spark, tables))
        .groupBy("column_no", "number", "text")
        .count()
        .withColumn("value", F.expr(value_sql))
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.expr(
                "min(struct(-count AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
    )
    # Collect the stats (at most one row per column) to recreate them in the caller's session.
    stats_rows = [tuple(row.asDict(recursive=True).values()) for row in stats.collect()]
    column_metadata = [
        (column_no, table, column, _base_type(STAR_TABLES[table], column))
        for column_no, (table, column) in enumerate(_COLUMNS)
    ]
    schema = "column_no int, table_name string, column_name string, kind string"
    return (
        create_small_dataframe(spark, column_metadata, schema)
        .join(
            create_small_dataframe(spark, stats_rows, to_ddl(dict(stats.dtypes))),
            "column_no",
            "left",
        )
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            f"{_format_value_sql('lowest')} AS min_value",
            f"{_format_value_sql('highest')} AS max_value",
            f"{_format_value_sql('top.value')} AS top_value",
            "-top.rank AS top_count",
        )
        .fillna(0)
    )


def _base_type(table: Table, column: str) -> str:
    return table.types[column].partition("(")[0]


def _unpivot_column_sql(table: Table, name: str) -> list[str]:
    """Build the SQL expressions that unpivot one column into ``(column_no, number, text)``."""
    number_sql, text_sql = "bigint(NULL)", name
    if (base_type := _base_type(table, name)) != "string":
        number_sql = _NUMERIC_CONVERSIONS[base_type][0].format(name)
        text_sql = "string(NULL)"
    column_no = _COLUMNS.index((table.name, name))
    return [
        f"{column_no} AS column_no",
        f"{number_sql} AS number",
        f"{text_sql} AS text",
    ]


def _bounded_partition_settings(spark: SparkSession, tables: Tables) -> dict[str, int]:
    """Return Spark settings that keep partition size bounded as the data volume grows."""
    row_counts = run_concurrently(spark, lambda name: tables[name].count(), STAR_TABLES)
    min_partitions = (
        sum(row_counts[name] for name, _ in _COLUMNS) // CELLS_PER_PARTITION + 1
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
    }


def _format_value_sql(value: str) -> str:
    cases = [
        f"WHEN '{base_type}' THEN {format_literal(decode_sql.format(f'{value}.number'), base_type)}"
        for base_type, (_, decode_sql) in _NUMERIC_CONVERSIONS.items()
    ]
    return f"CASE kind {' '.join(cases)} ELSE {value}.text END"
