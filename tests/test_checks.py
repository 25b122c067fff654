"""Tests for delivery data quality checks and manual entries, with hand-computed expected results.

The data errors in these deliveries are synthetic.
"""

from __future__ import annotations

from datetime import date

import pytest

from kickstand import jobs
from tests.building import (
    booking,
    channel,
    csv_lines,
    customer,
    days,
    manual_entry,
    motorcycle,
    promo,
    star,
    write_source,
)
from tests.comparing import rows


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on one otherwise valid delivery with table overrides."""
    return lambda job, **tables: job(
        spark, write_source(tmp_path, csv_lines=csv_lines({1: star(**tables)}))
    )


def get_violations(report_df, expected_rule_count: int) -> dict[str, tuple[int, int]]:
    """Assert the number of reported rules and return (violations, rows checked) per failed rule."""
    report_rows = rows(report_df, "table_name", "rule", "violations", "rows_checked")
    assert len(report_rows) == expected_rule_count
    return {
        f"{table}.{rule}": (violations, checked)
        for table, rule, violations, checked in report_rows
        if violations
    }


def test_not_null_flags_empty_field_despite_default_but_allows_whitespace(check):
    customers = [
        customer(1, is_tourist=None),
        customer(2, first_name=" "),
        customer(None),
    ]
    result = check(jobs.check_not_null, dim_customer=customers, dim_promo=[])
    assert get_violations(result, 56) == {"dim_customer.is_tourist": (1, 3)}


def test_primary_key_check_counts_each_duplicate_and_null_key_row(check):
    channels = [channel(1), channel(2), channel("2.0"), channel(None)]
    result = check(jobs.check_primary_keys, dim_channel=channels)
    assert get_violations(result, 9) == {"dim_channel.channel_id": (3, 4)}


def test_unique_check_is_case_sensitive_and_allows_multiple_nulls(check):
    codes = ["SUN", "SUN", "sun", "SUN ", None, None]
    result = check(
        jobs.check_unique, dim_promo=[promo(n, code=c) for n, c in enumerate(codes)]
    )
    assert get_violations(result, 9) == {"dim_promo.code": (2, 6)}


def test_foreign_key_check_matches_invalid_or_duplicate_parent_once_and_allows_null(
    check,
):
    customers = [customer(1, nationality="ESP")] * 2
    fact_rows = [booking(1), booking(2, customer_id=None), booking(3, customer_id=2)]
    result = check(
        jobs.check_foreign_keys, dim_customer=customers, fact_rental=fact_rows
    )
    assert get_violations(result, 12) == {"fact_rental.customer_id": (1, 3)}


def test_range_check_is_inclusive_and_rounds_amounts_first(check):
    motorcycles = [
        motorcycle(year, model_year=year) for year in (1989, 1990, 2100, 2101)
    ]
    fact_rows = [
        booking(1, subtotal="-0.004", rental_days=0),
        booking(2, subtotal="-0.005"),
    ]
    promos = [promo(1, discount_value="0.004"), promo(2, discount_value="0.005")]
    result = check(
        jobs.check_ranges,
        dim_motorcycle=motorcycles,
        fact_rental=fact_rows,
        dim_promo=promos,
    )
    assert get_violations(result, 16) == {
        "dim_motorcycle.model_year": (2, 4),
        "dim_promo.discount_value": (1, 2),
        "fact_rental.rental_days": (1, 2),
        "fact_rental.subtotal": (1, 2),
    }


def test_domain_check_requires_exact_match(check):
    statuses = ["no_show", "No_show", "active ", None]
    fact_rows = [booking(n, status=status) for n, status in enumerate(statuses)]
    result = check(jobs.check_domains, fact_rental=fact_rows)
    assert get_violations(result, 5) == {"fact_rental.status": (2, 4)}


def test_length_check_counts_code_points_and_trims_only_trailing_spaces(check):
    codes = ["ES  ", " ES", "E ", "ES\t", "ÑÜ", "😀", None]
    customers = [customer(n, nationality=code) for n, code in enumerate(codes)]
    result = check(jobs.check_lengths, dim_customer=customers)
    assert dict(rows(result, "nationality", "characters")) == {
        " ES": 3,
        "E ": 1,
        "ES\t": 3,
        "😀": 1,
    }


def test_date_order_check_reports_each_violated_rule_and_allows_equal_dates(check):
    date_keys = [(3, 2, 1), (5, 5, 5), (9, None, 1), (1, 3, 2)]
    columns = ("booking_date_key", "pickup_date_key", "return_date_key")
    fact_rows = [
        booking(n, **dict(zip(columns, keys))) for n, keys in enumerate(date_keys)
    ]
    assert sorted(
        rows(check(jobs.check_date_order, fact_rental=fact_rows), "rental_id", "rule")
    ) == [
        (0, "booking_after_pickup"),
        (0, "pickup_after_return"),
        (3, "pickup_after_return"),
    ]


def test_delivery_diff_compares_typed_values_with_previous_delivery(spark, tmp_path):
    previous = [channel(1), channel(2), channel(3), channel(4)]
    current = [
        *[channel("1.0", channel_name="Channel 1")] * 2,
        channel(2, channel_name="channel 2"),
    ]
    current += [channel(3), channel(3, channel_name="Other"), channel(5), channel(None)]
    lines = csv_lines({2: {"dim_channel": previous}, 9: {"dim_channel": current}})
    actual = rows(jobs.delivery_diff(spark, write_source(tmp_path, csv_lines=lines)))
    assert len(actual) == 18
    assert sorted(row for row in actual if any(row[2:])) == [
        (2, "dim_channel", 4, 0, 0, 0),
        (9, "dim_channel", 1, 1, 2, 1),
    ]


def test_defaults_apply_only_to_omitted_columns(spark, tmp_path):
    (day,) = days(date(2024, 1, 6), 1)
    manual_rows = [
        {},
        day | {"is_weekend": None},
        day | {"is_weekend": True},
        {"is_weekend": "yes"},
    ]
    entries = [
        manual_entry(n, "dim_calendar", row) for n, row in enumerate(manual_rows)
    ]
    entries += [
        manual_entry(7, "fact_rental", {"tax_amount": "-0.001"}),
        manual_entry(8, "dim_promo", {}),
    ]
    filled_df = jobs.apply_defaults(spark, write_source(tmp_path, manual_rows=entries))
    assert sorted(
        rows(filled_df, "entry_id", "column_name", "final_value", "defaulted")
    ) == [
        (0, "is_weekend", "False", True),
        (1, "is_weekend", None, False),
        (2, "is_weekend", "True", False),
        (7, "created_at", "2026-01-05 12:00:00", True),
        (7, "damage_fee", "0.00", True),
        (7, "deposit_amount", "0.00", True),
        (7, "deposit_status", "held", True),
        (7, "discount_amount", "0.00", True),
        (7, "tax_amount", "0.00", False),
        (7, "traffic_fines", "0.00", True),
    ]


def test_values_load_casts_manual_entries_and_drops_unparseable_rows(spark, tmp_path):
    manual_rows = [
        {"engine_cc": "250.0", "plate": " X "},
        {"engine_cc": "125cc"},
        {"model_year": 40000},
        {"status": "", "has_gps": True, "Plate": "ignored"},
    ]
    entries = [
        manual_entry(n, "dim_motorcycle", row) for n, row in enumerate(manual_rows)
    ]
    typed_df = jobs.values_load(spark, write_source(tmp_path, manual_rows=entries))
    assert sorted(
        rows(typed_df, "entry_id", "plate", "engine_cc", "has_gps", "status")
    ) == [
        (0, " X ", 250, False, "available"),
        (3, None, None, True, None),
    ]
