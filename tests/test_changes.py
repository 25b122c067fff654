"""Tests for jobs that modify tables: persisted output, idempotency and incremental batches."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from kickstand import Store, jobs, open_tables
from kickstand.schema import RENTAL
from tests.building import booking, change, customer, manual_entry, promo, write_source
from tests.comparing import rows


def test_chained_jobs_share_a_store_and_can_be_rolled_back(spark, tmp_path, out_dir):
    source = write_source(
        tmp_path,
        fact_rental=[
            booking(1, status="cancelled", traffic_fines=9),
            booking(2, status="no_show"),
        ],
        manual_rows=[
            manual_entry(1, "dim_promo", promo(3)),
            manual_entry(2, "dim_promo", promo(3)),
        ],
    )
    store = Store(spark, out_dir)

    def get_row_counts() -> tuple[int, int, int]:
        tables = open_tables(spark, out_dir)
        flagged_df = tables["dim_motorcycle"].where("status = 'maintenance'")
        return (
            flagged_df.count(),
            tables["fact_rental"].count(),
            tables["dim_promo"].count(),
        )

    jobs.flag_maintenance(spark, source, out_dir)
    jobs.purge_cancelled(spark, out_dir, out_dir)
    assert store.version().notes == {"rentals_remaining": 1}
    jobs.append_promo(spark, out_dir, out_dir)
    assert get_row_counts() == (1, 1, 3)

    assert (
        rows(jobs.append_promo(spark, out_dir, out_dir), "outcome") == [("exists",)] * 2
    )
    assert get_row_counts() == (1, 1, 3)
    store.restore(1)
    assert get_row_counts() == (0, 2, 2)


def test_dataframe_source_is_versioned_for_rollback(spark, tmp_path, out_dir):
    source = write_source(
        tmp_path, fact_rental=[booking(1, status="cancelled"), booking(2)]
    )
    jobs.purge_cancelled(
        spark, {"fact_rental": open_tables(spark, source)["fact_rental"]}, out_dir
    )
    assert [Store(spark, out_dir).read("fact_rental", n).count() for n in (1, 2)] == [
        2,
        1,
    ]


def test_upsert_quarantines_with_reasons_and_is_idempotent(spark, tmp_path, out_dir):
    manual_rows = [
        customer(1, first_name="Early"),
        customer(1, first_name="Late"),
        customer(2, email=customer(3)["email"]),
        customer(4, nationality="ESP", created_date_key=19990101),
        customer(5, is_tourist="yes"),
        customer(6),
    ]
    entries = [
        manual_entry(n, "dim_customer", row) for n, row in enumerate(manual_rows)
    ]
    source = write_source(tmp_path, manual_rows=entries)
    for _ in range(2):
        merged_df = jobs.customer_upsert(spark, source, out_dir)
        assert sorted(rows(merged_df, "customer_id", "first_name", "outcome")) == [
            (1, "Late", "updated"),
            (2, "First2", "kept"),
            (3, "First3", "kept"),
            (6, "First6", "inserted"),
        ]
    quarantine_df = Store(spark, out_dir).read("customer_quarantine")
    assert sorted(
        rows(quarantine_df, "entry_id", "outcome", "unreadable_column", "broken_rules")
    ) == [
        (2, "email_taken", None, []),
        (3, "invalid", None, ["length:nationality", "foreign_key:created_date_key"]),
        (4, "unreadable", "is_tourist", None),
    ]


def test_late_arriving_update_does_not_restore_deleted_booking(
    spark, tmp_path, out_dir
):
    store = Store(spark, out_dir)
    invalid_update = change(3, "update", 2, minutes=9, customer_id=404)
    delete = change(1, "delete", 1, minutes=5)
    first_batch = write_source(tmp_path / "1", rental_changes=[delete, invalid_update])
    jobs.merge_rental_changes(spark, first_batch, out_dir)
    files_before = store.version().tables["fact_rental"]

    late_batch = write_source(
        tmp_path / "2",
        rental_changes=[change(2, "update", 1, minutes=1), invalid_update],
    )
    merged_df = jobs.merge_rental_changes(spark, late_batch, out_dir)
    assert rows(merged_df, "rental_id", "last_change_id") == [(2, None)]
    assert store.version().tables["fact_rental"] == files_before
    quarantined = rows(store.read("unsound_changes"), "change_id", "broken_rules")
    assert quarantined == [(3, ["foreign_key:customer_id"])]


def test_refresh_moves_booking_between_months_and_drops_empty_groups(
    spark, tmp_path, out_dir
):
    change_log = [
        change(1, "update", 1, booking_date_key=20240301),
        change(2, "delete", 2),
    ]
    jobs.summary_refresh(
        spark, write_source(tmp_path, rental_changes=change_log), out_dir
    )
    before_df, after_df = (
        Store(spark, out_dir).read("rental_summary", n) for n in (1, 2)
    )
    assert rows(before_df, "booking_month", "total_bookings") == [(date(2024, 1, 1), 2)]
    assert rows(after_df, "booking_month", "total_bookings") == [(date(2024, 3, 1), 1)]


def test_append_bookings_does_not_rewrite_existing_files(spark, tmp_path, out_dir):
    manual_rows = [
        booking(3),
        booking(4, motorcycle_id=404),
        booking(5, booking_reference="B1"),
    ]
    entries = [manual_entry(n, "fact_rental", row) for n, row in enumerate(manual_rows)]
    outcomes_df = jobs.append_bookings(
        spark, write_source(tmp_path, manual_rows=entries), out_dir
    )
    assert dict(rows(outcomes_df, "rental_id", "outcome")) == {
        3: "inserted",
        4: "invalid",
        5: "exists",
    }
    before_df, after_df = (Store(spark, out_dir).read("fact_rental", n) for n in (1, 2))
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert sorted(rows(after_df)) == [
        *sorted(rows(before_df)),
        tuple(booking(3).values()),
    ]


def test_clustered_write_preserves_rows_and_sorts_within_month_partitions(
    spark, samples, out_dir
):
    source = str(samples / "sf0.001")
    for _ in range(2):
        jobs.clustered_write(spark, source, out_dir)
    stored_df = Store(spark, out_dir).read("fact_rental")
    source_df = open_tables(spark, source)["fact_rental"]
    assert sorted(rows(stored_df, *RENTAL.columns)) == sorted(rows(source_df))

    for file in stored_df.inputFiles():
        columns = pq.ParquetFile(file.removeprefix("file://")).read().to_pydict()
        (month,) = {key // 100 for key in columns["booking_date_key"]}
        assert f"/booking_month={month}/" in file
        sort_keys = list(zip(columns["branch_pickup_id"], columns["customer_id"]))
        assert sort_keys == sorted(sort_keys)
