"""Routine updates and deletes, either persisted or executed as a dry run."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.measures import has_incident
from kickstand.operators.edits import delete_where, insert_missing, update_matching
from kickstand.operators.frames import create_small_dataframe, union_all
from kickstand.plans.changes.revisions import publish_revision
from kickstand.schema import PROMO, RENTAL
from kickstand.sources.clustering import stage_bookings, get_clustering_columns
from kickstand.sources.rows import from_rows
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, Tables, open_tables

# The promotion added by the dry-run insert.
TRIAL_PROMO = {
    "promo_id": 999,
    "code": "DEMO5",
    "discount_type": "percent",
    "discount_value": Decimal("5.00"),
}


def with_incidents_in_maintenance(tables: Tables) -> Tables:
    """Return the tables with every motorcycle that ever had an incident set to maintenance."""
    incident_motorcycle_ids = (
        tables["fact_rental"].where(has_incident()).select("motorcycle_id")
    )
    motorcycles = update_matching(
        tables["dim_motorcycle"], incident_motorcycle_ids, status=F.lit("maintenance")
    )
    return tables.replace(dim_motorcycle=motorcycles)


def without_cancelled(tables: Tables) -> Tables:
    """Return the tables without cancelled bookings. No-shows are retained."""
    remaining = delete_where(tables["fact_rental"], F.col("status") == "cancelled")
    return tables.replace(fact_rental=remaining)


def with_trial_promo(tables: Tables) -> Tables:
    """Return the tables with ``TRIAL_PROMO`` inserted, unless its id or code already exists."""
    promos = tables["dim_promo"]
    trial_promo = from_rows(
        promos.sparkSession, PROMO, list(TRIAL_PROMO), [tuple(TRIAL_PROMO.values())]
    )
    return tables.replace(dim_promo=insert_missing(promos, trial_promo, PROMO))


def flag_maintenance(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Set every motorcycle involved in an incident to maintenance and publish the dimension."""
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    staged = store.stage(
        "dim_motorcycle", with_incidents_in_maintenance(tables)["dim_motorcycle"]
    )
    publish_revision(store, tables, {"dim_motorcycle": staged})
    return staged.read(spark)


def purge_cancelled(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Delete cancelled bookings and record ``rentals_remaining`` in the new version's notes."""
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    staged = stage_bookings(
        store, without_cancelled(tables)["fact_rental"], get_clustering_columns(store)
    )
    remaining = staged.select(RENTAL.columns).read(spark)
    publish_revision(
        store, tables, {"fact_rental": staged}, rentals_remaining=remaining.count()
    )
    return remaining


def what_if_session(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run an update, a delete and an insert, counting rows before, during and after each.

    Each dry run uses its own copy of the table definitions and writes nothing. Rolling back just
    discards that copy, so even a crash cannot persist a change. The "after" counts come from
    reopening the source.
    """
    original_tables = open_tables(spark, source)
    promo_id = TRIAL_PROMO["promo_id"]
    promo_measure = f"promo_{promo_id}"
    # Per dry run: the transform, the table to inspect, and the SQL expression to count rows by.
    trials = {
        "update": (with_incidents_in_maintenance, "dim_motorcycle", "status"),
        "delete": (without_cancelled, "fact_rental", "'rentals_remaining'"),
        "insert": (
            with_trial_promo,
            "dim_promo",
            f"IF(promo_id = {promo_id}, '{promo_measure}', NULL)",
        ),
    }
    phases = ("before", "during", "after")
    labeled_rows = union_all(
        tables[table_name].selectExpr(
            f"'{trial}' AS trial", f"{measure_expr} AS measure", f"'{phase}' AS phase"
        )
        for trial, (transform, table_name, measure_expr) in trials.items()
        for phase, tables in zip(
            phases,
            (original_tables, transform(original_tables), open_tables(spark, source)),
        )
    )
    placeholder_rows = create_small_dataframe(
        spark,
        [("delete", "rentals_remaining", None), ("insert", promo_measure, None)],
        "trial string, measure string, phase string",
    )
    return (
        labeled_rows.where("measure IS NOT NULL")
        .union(placeholder_rows)
        .groupBy("trial", "measure")
        .agg(
            *[
                F.count_if(F.col("phase") == phase).alias(f"rows_{phase}")
                for phase in phases
            ]
        )
    )
