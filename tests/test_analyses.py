"""Boundary cases of the analyses, with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from kickstand import jobs, open_tables
from kickstand.operators.frames import create_small_dataframe
from kickstand.plans.analyses.views import with_net_revenue
from kickstand.schema import RULES
from tests.building import booking, branch, customer, days, promo, write_source
from tests.comparing import rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on bookings that are numbered from 1 and given by their distinctive values."""

    def on_bookings(job, *bookings: dict, **tables):
        fact = [booking(n, **values) for n, values in enumerate(bookings, 1)]
        return job(
            spark, write_source(tmp_path / job.__name__, fact_rental=fact, **tables)
        )

    return on_bookings


def rental_dates(first: int, last: int, **values) -> dict:
    return {
        "pickup_date_key": 20240000 + first,
        "return_date_key": 20240000 + last,
    } | values


def rental_branches(origin: int, target: int) -> dict:
    return {"branch_pickup_id": origin, "branch_return_id": target}


def test_only_saturday_and_sunday_are_the_weekend(run):
    friday_to_monday = [
        {"booking_date_key": 20240105 + n, "total_amount": 2**n} for n in range(4)
    ]
    assert rows(run(jobs.weekend_vs_weekday, *friday_to_monday)) == [
        ("Weekday", 2, Decimal("4.50")),
        ("Weekend", 2, Decimal("3.00")),
    ]


def test_duration_bands_end_at_two_and_seven_days(run):
    result = run(
        jobs.duration_segments, *[{"rental_days": days} for days in (2, 3, 7, 8)]
    )
    assert rows(result, "duration_segment", "avg_days") == [
        ("Media (3-7 dias)", 5),
        ("Corta (1-2 dias)", 2),
        ("Larga (+7 dias)", 8),
    ]


def test_half_a_cent_rounds_up(run):
    result = run(
        jobs.revenue_by_channel, {"total_amount": 0.01}, {"total_amount": 0.02}
    )
    assert rows(result, "avg_ticket_eur") == [(Decimal("0.02"),)]


def test_expected_tax_and_its_gap_are_rounded_separately(run):
    result = run(jobs.tax_audit, {"subtotal": 0.5, "tax_amount": 0.11})
    assert rows(result, "expected_tax", "tax_diff") == [
        (Decimal("0.11"), Decimal("0.01"))
    ]


def test_the_mean_spender_is_not_above_average(run):
    spends = [{"customer_id": n, "total_amount": 10 * n} for n in (1, 2, 3)]
    assert rows(run(jobs.above_average_customers, *spends), "customer_id") == [(3,)]


def test_a_tie_at_the_cut_off_goes_to_the_lower_id(run):
    spends = [{"customer_id": n} for n in range(12, 0, -1)]
    result = run(
        jobs.top_customers, *spends, dim_customer=[customer(n) for n in range(1, 13)]
    )
    assert rows(result, "customer_id", "rn_spend") == [(n, n) for n in range(1, 11)]


def test_idle_motorcycles_count_as_zero_but_stay_out_of_the_category_mean(run):
    bookings = [{"motorcycle_id": 1}] * 7 + [{"motorcycle_id": 2}] * 8
    usage = run(jobs.fleet_utilization, *bookings)
    assert rows(usage, "motorcycle_id", "bookings") == [(3, 0), (1, 7), (2, 8)]
    best = run(jobs.above_category_average, *bookings)
    assert rows(best, "motorcycle_id", "avg_bookings") == [(2, Decimal("7.5"))]


def test_ticket_delta_skips_a_cancellation(run):
    cancelled = {"total_amount": 99, "status": "cancelled"}
    tickets = [{"total_amount": 10}, cancelled, {"total_amount": 4}]
    result = run(jobs.customer_ticket_delta, *tickets)
    assert rows(result, "rental_id", "delta_vs_prev") == [(1, None), (3, -6)]


def test_preview_looks_past_bookings_that_the_view_leaves_out(run):
    result = run(jobs.enriched_preview, *[{"channel_id": 9}] * 12, *[{}] * 12)
    assert rows(result, "rental_id") == [(n,) for n in range(13, 23)]


def test_days_are_counted_across_a_leap_day(run):
    assert rows(run(jobs.rental_days_between, rental_dates(228, 301))) == [(1, 2)]


def test_lost_bookings_earn_nothing_yet_count_in_the_summary(spark, tmp_path):
    statuses = ["active", "cancelled", "no_show"]
    fact = [
        booking(n, status=s, damage_fee=1, traffic_fines=1)
        for n, s in enumerate(statuses)
    ]
    tables = open_tables(spark, write_source(tmp_path, fact_rental=fact))
    ids = create_small_dataframe(
        spark, [(0,), (1,), (2,), (404,), (None,)], "rental_id bigint"
    )
    earned = dict(rows(with_net_revenue(ids, tables["fact_rental"])))
    assert earned == {0: 100, 1: 0, 2: 0, 404: 0, None: 0}
    summary = jobs.rental_summary(spark, tables)
    assert rows(summary, "revenue_net_before_tax_eur", "incident_count") == [(300, 3)]


def test_a_pickup_on_the_return_day_is_no_clash(run):
    hires = [
        rental_dates(401, 405),
        rental_dates(405, 409),
        rental_dates(406, 407),
        rental_dates(408, 420),
        rental_dates(406, 406),
    ]
    result = run(jobs.double_booked_motorcycles, *hires)
    assert dict(rows(result, "rental_id", "clashes")) == {2: 2, 3: 1, 4: 1}


def test_a_long_hire_loads_every_month_that_it_spans(run):
    result = run(
        jobs.branch_peak_demand, rental_dates(130, 401), rental_dates(310, 312)
    )
    assert sorted(rows(result, "hire_days", "peak_on_hire", "peak_date")) == [
        (2, 1, date(2024, 1, 30)),
        (29, 1, date(2024, 2, 1)),
        (33, 2, date(2024, 3, 10)),
    ]


def test_the_largest_surplus_fills_the_largest_shortage_first(run):
    trips = (
        [rental_branches(3, 1)] * 2
        + [rental_branches(4, 1)] * 3
        + [rental_branches(4, 2)]
    )
    result = run(
        jobs.fleet_rebalancing_plan, *trips, dim_branch=[branch(n) for n in range(1, 5)]
    )
    assert sorted(rows(result)) == [(1, 1, 3, 1), (1, 1, 4, 4), (1, 2, 3, 1)]


def test_accounts_are_linked_through_one_another(run):
    # These contact details are made up.
    accounts = [
        customer(1, email="kim@mail.example"),
        customer(2, email=" KIM@mail.example", phone="+999 123 4567"),
        customer(3, phone="999-1234567"),
        customer(4, phone="n/a"),
        customer(5, phone="n/a", email="9991234567"),
    ]
    result = run(jobs.customer_identity_groups, dim_customer=accounts)
    assert sorted(rows(result)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_revenue_reconciles_across_the_analyses(spark, samples):
    source = str(samples / "sf0.001")
    kpis = jobs.headline_kpis(spark, source).first()
    for job in jobs.revenue_by_channel, jobs.revenue_by_province, jobs.rental_summary:
        amounts = rows(job(spark, source), "revenue_gross_eur")
        assert sum(amount for (amount,) in amounts) == kpis.revenue_gross_eur
    running = rows(jobs.monthly_running_revenue(spark, source), "revenue_running_eur")
    assert running[-1] == (kpis.revenue_completed_eur,)


def test_warehouse_audit_reports_every_rule_and_only_real_breaches(run):
    result = run(
        jobs.warehouse_audit, {"customer_id": 9}, {"rental_id": 1, "status": "lost"}, {}
    )
    found = rows(result, "table_name", "kind", "rule", "rows_checked", "violations")
    assert sorted(row[:3] for row in found) == sorted(
        (r.table, r.kind, r.name) for r in RULES
    )
    assert sorted(row for row in found if row[-1]) == [
        ("fact_rental", "domain", "status", 3, 1),
        ("fact_rental", "foreign_key", "customer_id", 3, 1),
        ("fact_rental", "primary_key", "rental_id", 3, 2),
    ]


@pytest.mark.parametrize("job", [jobs.tax_audit, jobs.booking_reconciliation])
def test_a_float_rate_gives_the_rows_of_the_decimal_that_it_spells(spark, samples, job):
    source = str(samples / "sf0.001")
    exact = job(spark, source, Decimal("0.21"))
    spelled = job(spark, source, 0.21)
    assert sorted(rows(spelled)) == sorted(rows(exact))


def test_months_with_equal_revenue_share_a_rank_and_leave_no_gap(run):
    earnings = [
        (20240105, 10),
        (20240201, 4),
        (20240229, 6),
        (20240301, 3),
        (20250101, 99),
    ]
    bookings = [
        {"booking_date_key": key, "total_amount": total} for key, total in earnings
    ]
    assert rows(run(jobs.month_revenue_rank, *bookings, {"status": "active"})) == [
        (date(2024, 1, 1), 10, 1),
        (date(2024, 2, 1), 10, 1),
        (date(2024, 3, 1), 3, 2),
    ]


def test_growth_is_null_after_a_gap_year_or_one_without_revenue(run):
    earnings = {2020: 8, 2021: 7, 2023: 0, 2024: 5}
    calendar = [day for year in earnings for day in days(date(year, 1, 1), 1)]
    bookings = [
        {"booking_date_key": day["date_key"], "total_amount": earnings[day["year"]]}
        for day in calendar
    ]
    result = run(jobs.revenue_rollup, *bookings, dim_calendar=calendar)
    assert sorted(rows(result, "level", "booking_year", "growth_pct")) == [
        (level, year, Decimal("-12.5") if year == 2021 else None)
        for level in ("branch", "community", "province", "total")
        for year in earnings
    ]


def test_equal_spends_straddle_the_edges_of_deciles(run):
    bookings = [{"customer_id": n, "total_amount": 10} for n in range(1, 16)]
    result = run(
        jobs.customer_value_deciles, *bookings, {"customer_id": 15, "total_amount": 1}
    )
    ranked = sorted(
        rows(result, "rn_spend", "customer_id", "decile", "cumulative_spent_eur")
    )
    _, customers, deciles, cumulative = map(list, zip(*ranked))
    assert customers == [15, *range(1, 15)]
    assert deciles == [1, 1, 2, 3, 3, 4, 5, 5, 6, 7, 7, 8, 9, 9, 10]
    assert cumulative == list(range(11, 152, 10))


def test_a_cohort_counts_all_its_members_and_no_booking_before_sign_up(run):
    members = [customer(n, created_date_key=20240229) for n in (1, 2, 3)]
    booked = [(1, 20240131), (1, 20240201), (1, 20240202), (1, 20240401), (2, 20240430)]
    bookings = [{"customer_id": n, "booking_date_key": key} for n, key in booked]
    assert sorted(
        rows(run(jobs.signup_cohort_retention, *bookings, dim_customer=members))
    ) == [
        (date(2024, 2, 1), False, 0, 3, 1, Decimal("33.33"), 242),
        (date(2024, 2, 1), False, 2, 3, 2, Decimal("66.67"), 242),
    ]


@pytest.mark.parametrize(("incidents", "percentile"), [(19, 19), (20, 19), (21, 20)])
def test_the_95th_percentile_is_a_real_cost_and_a_cost_at_the_deposit_is_covered(
    run, incidents, percentile
):
    costs = range(1, incidents + 1)
    bookings = [
        {"damage_fee": n - 1, "traffic_fines": 1, "deposit_amount": 18} for n in costs
    ]
    result = run(jobs.deposit_shortfall, *bookings, {})
    excess = [n - 18 for n in costs if n > 18]
    assert rows(result) == [
        (
            "scooter",
            "Channel 1",
            incidents,
            sum(costs),
            len(excess),
            sum(excess),
            percentile,
        )
    ]


def test_every_promoted_booking_weighs_the_mean_of_its_own_peers(run):
    january = {"booking_date_key": 20240102}
    march = {"booking_date_key": 20240301}
    peers = [
        january | {"rental_days": 1, "status": "no_show"},
        january | {"rental_days": 3},
    ]
    peers += [march | {"rental_days": 8, "branch_pickup_id": 2}]
    promoted = [january, january | {"discount_amount": 130}, march, {"channel_id": 2}]
    promoted = [values | {"promo_id": 1} for values in promoted]
    result = run(jobs.promo_impact, *peers, *promoted, {"promo_id": 404})
    assert sorted(rows(result)) == [
        pytest.approx((1, "CODE1", 4, 3, 0, 100 / 3, 2, 4, 170 / 3, 200 / 3)),
        (2, "CODE2", 0, 0, *[None] * 6),
    ]


def test_a_profile_compares_values_in_their_own_type(run):
    values = [{"rental_days": n, "subtotal": -0.5 * n} for n in (10, 9, 10, 9, 11)]
    promos = [promo(1, description=""), promo(2)]
    result = run(jobs.column_profile, *values, dim_promo=promos, dim_channel=[])
    profile = {f"{table}.{column}": figures for table, column, *figures in rows(result)}
    assert len(profile) == 68
    assert profile["fact_rental.rental_days"] == [5, 0, 3, "9", "11", "9", 2]
    assert profile["fact_rental.subtotal"] == [5, 0, 3, "-5.50", "-4.50", "-5.00", 2]
    assert profile["fact_rental.created_at"] == [
        5,
        0,
        1,
        *["2024-01-02 09:00:00"] * 3,
        5,
    ]
    assert profile["fact_rental.promo_id"] == [5, 5, 0, None, None, None, 0]
    assert profile["dim_promo.description"] == [2, 1, 1, "", "", "", 1]
    assert profile["dim_motorcycle.has_gps"] == [3, 0, 1, "True", "True", "True", 3]
    assert profile["dim_channel.channel_id"] == [0, 0, 0, None, None, None, 0]
