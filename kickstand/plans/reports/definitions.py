"""Spark SQL definitions of the warehouse's two views and function, as stored in the catalog.

Tests check the views against the same expectations as their DataFrame equivalents.
"""

from __future__ import annotations

from dataclasses import dataclass

from kickstand.functions.arithmetic import MONEY_TOTAL_TYPE
from kickstand.functions.measures import LOST_STATUSES, NO_PROMO
from kickstand.plans.analyses.views import ENRICHED_COLUMNS
from kickstand.schema import MONEY_TYPE

# Join branches and provinces to the bookings one at a time. If they were joined first, Spark would
# estimate the result as the product of their sizes and shuffle all bookings to join with it.
_ROLE_PLAYING_DIMS_SQL = """
    WITH
        days AS (SELECT date_key, date_value FROM dim_calendar),
        origin (branch_pickup_id, pickup_branch_name, pickup_city, province_id) AS (
            SELECT branch_id, branch_name, city, province_id FROM dim_branch
        ),
        provinces (province_id, pickup_province, pickup_autonomous_community) AS (
            SELECT province_id, province_name, autonomous_community FROM dim_province
        )
"""

# Most queries select few of the view's columns. Join the small dimensions first so that their keys
# are pruned before rows are shuffled for the join with a large dimension.
_ENRICHED_SQL = f"""
    SELECT {", ".join(ENRICHED_COLUMNS)}
    FROM (
        SELECT
            *,
            method_name AS payment_method,
            coalesce(code, '{NO_PROMO}') AS promo_code,
            greatest(damage_fee, traffic_fines) > 0 AS has_incident
        FROM (SELECT *, subtotal - discount_amount AS net_before_tax FROM fact_rental)
        JOIN dim_channel USING (channel_id)
        JOIN dim_payment_method USING (payment_method_id)
        JOIN days AS booked (booking_date_key, booking_date) USING (booking_date_key)
        JOIN days AS taken (pickup_date_key, pickup_date) USING (pickup_date_key)
        JOIN days AS returned (return_date_key, return_date) USING (return_date_key)
        LEFT JOIN dim_promo USING (promo_id)
        JOIN origin USING (branch_pickup_id)
        JOIN provinces USING (province_id)
        JOIN (SELECT branch_id, branch_name FROM dim_branch)
            AS target (branch_return_id, return_branch_name) USING (branch_return_id)
        JOIN (SELECT motorcycle_id, brand, model, category, engine_cc FROM dim_motorcycle)
            AS fleet (motorcycle_id, brand, motorcycle_model, motorcycle_category, engine_cc)
            USING (motorcycle_id)
        JOIN dim_customer USING (customer_id)
    )
"""

_SUMMARY_SQL = f"""
    SELECT
        pickup_autonomous_community,
        pickup_province,
        trunc(date_value, 'month') AS booking_month,
        count(*) AS total_bookings,
        count_if(status = 'completed') AS completed_bookings,
        count_if(status IN {LOST_STATUSES}) AS lost_bookings,
        (lost_bookings * 100000 div count(*) * 0.001)::decimal(5,2) AS lost_booking_rate_pct,
        sum(total_amount) AS revenue_gross_eur,
        sum(subtotal - discount_amount)::{MONEY_TOTAL_TYPE} AS revenue_net_before_tax_eur,
        (sum(rental_days) * 1000 div count(*) * 0.001)::decimal(10,2) AS avg_rental_days,
        count_if(greatest(damage_fee, traffic_fines) > 0) AS incident_count
    FROM fact_rental
    JOIN origin USING (branch_pickup_id)
    JOIN provinces USING (province_id)
    JOIN days ON date_key = booking_date_key
    GROUP BY 1, 2, 3
"""


@dataclass(frozen=True)
class View:
    query: str
    description: str
    net_column: str


VIEWS = {
    "vw_rental_enriched": View(
        _ROLE_PLAYING_DIMS_SQL + _ENRICHED_SQL,
        "Each booking with its dimensions, net amount and incident flag.",
        "net_before_tax",
    ),
    "vw_rental_summary": View(
        _ROLE_PLAYING_DIMS_SQL + _SUMMARY_SQL,
        "Volume, losses, revenue and incidents by pickup province and booking month.",
        "revenue_net_before_tax_eur",
    ),
}

FUNCTION_NAME = "fn_rental_net_revenue"


def function_sql(bookings_table: str) -> str:
    """Return the SQL UDF definition. Its subquery becomes a join, so it scales to whole tables."""
    return f"""
        FUNCTION {FUNCTION_NAME}(wanted_id bigint) RETURNS {MONEY_TYPE}
        COMMENT 'Net revenue of a booking before tax; zero if it is lost or unknown.'
        RETURN coalesce(
            (
                SELECT max(subtotal - discount_amount)
                FROM {bookings_table}
                WHERE rental_id = wanted_id AND status NOT IN {LOST_STATUSES}
            ),
            0
        )
    """
