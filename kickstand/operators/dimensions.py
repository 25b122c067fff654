"""Joins from bookings or per-key aggregates to dimensions, including role-playing dimensions.

Catalyst prunes unused columns but not unused joins, so each analysis joins only the dimensions
it needs. Unless stated otherwise, unmatched rows are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.measures import NO_PROMO
from kickstand.operators.joins import salted_join
from kickstand.sources.tables import Tables


def _join_large_dimension(
    rows: DataFrame, tables: Tables, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    """Use a salted join for booking-level rows; per-key aggregates have no skew to mitigate."""
    if "rental_id" in rows.columns and "fact_rental" in tables:
        return salted_join(
            rows, dimension, key, "rental_id", tables["fact_rental"], how
        )
    return rows.join(dimension, key, how)


def with_dates(
    rows: DataFrame, tables: Tables, *roles: str, how: str = "inner"
) -> DataFrame:
    """Add ``<role>_date`` for each ``<role>_date_key``, such as booking, pickup or return."""
    for role in roles:
        dates = tables["dim_calendar"].selectExpr(
            f"date_key AS {role}_date_key", f"date_value AS {role}_date"
        )
        rows = rows.join(dates, f"{role}_date_key", how)
    return rows


def with_branch(
    rows: DataFrame, tables: Tables, *roles: str, how: str = "inner"
) -> DataFrame:
    """Add the name, city and province id of the pickup or return branch, prefixed by the role."""
    for role in roles:
        branches = tables["dim_branch"].selectExpr(
            f"branch_id AS branch_{role}_id",
            f"branch_name AS {role}_branch_name",
            f"city AS {role}_city",
            f"province_id AS {role}_province_id",
        )
        rows = _join_large_dimension(rows, tables, branches, f"branch_{role}_id", how)
    return rows


def with_pickup_province(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the pickup branch, ``pickup_province`` and ``pickup_autonomous_community``."""
    provinces = tables["dim_province"].selectExpr(
        "province_id AS pickup_province_id",
        "province_name AS pickup_province",
        "autonomous_community AS pickup_autonomous_community",
    )
    return with_branch(rows, tables, "pickup").join(provinces, "pickup_province_id")


def with_customer(rows: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add the customer's names, nationality and tourist flag."""
    customers = tables["dim_customer"].selectExpr(
        "customer_id", "first_name", "last_name", "nationality", "is_tourist"
    )
    return _join_large_dimension(rows, tables, customers, "customer_id", how)


def with_motorcycle(rows: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add the motorcycle's specification."""
    motorcycles = tables["dim_motorcycle"].selectExpr(
        "motorcycle_id",
        "brand",
        "model AS motorcycle_model",
        "category AS motorcycle_category",
        "engine_cc",
        "model_year",
    )
    return _join_large_dimension(rows, tables, motorcycles, "motorcycle_id", how)


def with_channel(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``channel_name``."""
    return rows.join(tables["dim_channel"], "channel_id")


def with_payment_method(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``payment_method``."""
    methods = tables["dim_payment_method"].withColumnRenamed(
        "method_name", "payment_method"
    )
    return rows.join(methods, "payment_method_id")


def with_promo_code(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``promo_code``. Rows with no matching promotion are kept and default to ``NO_PROMO``."""
    codes = tables["dim_promo"].selectExpr("promo_id", "code AS promo_code")
    return rows.join(codes, "promo_id", "left").withColumn(
        "promo_code", F.coalesce("promo_code", F.lit(NO_PROMO))
    )
