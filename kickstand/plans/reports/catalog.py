"""Expose the warehouse to SQL users as nine tables, two views and a function, with descriptions.

The objects are created once, in a database of the session catalog, and then reflect whatever jobs
using that catalog publish to the warehouse folder. Creating or dropping them never modifies data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kickstand.functions.arithmetic import MONEY_TOTAL_TYPE
from kickstand.plans.reports.definitions import FUNCTION_NAME, VIEWS, function_sql
from kickstand.schema import STAR_TABLES
from kickstand.session import run_concurrently
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, open_tables


def create_catalog_objects(
    spark: SparkSession, source: Source, database: str | None = None
) -> str:
    """Create or replace the twelve catalog objects and return their database name.

    The database becomes the session's current one and is named after the folder by default. A
    catalog can only reference files, so DataFrame inputs are first written to the shared folder.
    """
    if isinstance(source, Mapping):
        store, source_tables = Store(spark), open_tables(spark, source)
        store.publish(
            {
                name: source_tables.stored(name)
                or store.stage(name, source_tables[name])
                for name in STAR_TABLES
            }
        )
    else:
        store = Store(spark, source)
    store.pointers.point_at(store.tables())

    database = database or store.pointers.warehouse
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    spark.catalog.setCurrentDatabase(database)
    # A temporary view with the same name would shadow the catalog object.
    for name in (*STAR_TABLES, *VIEWS):
        spark.catalog.dropTempView(name)

    backing_db = store.pointers.database
    table_ddls = [
        f"""CREATE OR REPLACE VIEW {name}
            ({", ".join(f"{f.name} {_comment_clause(f.description)}" for f in table.fields)})
            {_comment_clause(table.description)} AS SELECT * FROM {backing_db}.{name}"""
        for name, table in STAR_TABLES.items()
    ]
    view_ddls = [
        f"CREATE OR REPLACE VIEW {name} {_comment_clause(view.description)} AS {view.query}"
        for name, view in VIEWS.items()
    ]
    function_ddl = f"CREATE OR REPLACE {function_sql(f'{backing_db}.fact_rental')}"
    for statements in (table_ddls, [*view_ddls, function_ddl]):
        run_concurrently(spark, spark.sql, statements)
    return database


def drop_catalog_objects(spark: SparkSession) -> None:
    """Drop the twelve catalog objects from the current database, if they exist."""
    spark.sql(f"DROP FUNCTION IF EXISTS {FUNCTION_NAME}")
    for name in (*VIEWS, *STAR_TABLES):
        spark.sql(f"DROP VIEW IF EXISTS {name}")


def register_views(spark: SparkSession, source: Source) -> DataFrame:
    """Create the catalog objects and query each for its row count and net revenue."""
    create_catalog_objects(spark, source)
    return probe_names(spark)


def probe_names(spark: SparkSession) -> DataFrame:
    """Return each catalog object's current row count and net revenue, where applicable.

    Dimensions are counted in a single stage, and bookings in the same scan that calls the function.
    """

    def metrics_sql(
        name: str, kind: str, count_expr: str, net_column: str | None = None
    ) -> str:
        net_total = f"coalesce(sum({net_column}), 0)" if net_column else "NULL"
        return f"'{name}', '{kind}', CAST({count_expr} AS bigint), CAST({net_total} AS {MONEY_TOTAL_TYPE})"

    def build_query(relation: str, *metric_rows: str) -> str:
        return f"""
            SELECT stack({len(metric_rows)}, {", ".join(metric_rows)})
                AS (object_name, object_kind, row_count, net_eur)
            FROM {relation}
        """

    dimensions = [name for name in STAR_TABLES if name != "fact_rental"]
    dimension_union = " UNION ALL ".join(
        f"SELECT '{name}' AS origin FROM {name}" for name in dimensions
    )
    queries = [
        build_query(
            f"({dimension_union})",
            *[
                metrics_sql(name, "table", f"count_if(origin = '{name}')")
                for name in dimensions
            ],
        ),
        build_query(
            f"(SELECT {FUNCTION_NAME}(rental_id) AS net FROM fact_rental)",
            metrics_sql("fact_rental", "table", "count(*)"),
            metrics_sql(FUNCTION_NAME, "function", "NULL", "net"),
        ),
        *[
            build_query(name, metrics_sql(name, "view", "count(*)", view.net_column))
            for name, view in VIEWS.items()
        ],
    ]
    return spark.sql("UNION ALL".join(queries))


def _comment_clause(description: str | None) -> str:
    return f"COMMENT {description!r}" if description else ""
