"""Tests that reusing an output directory across runs leaves no stale data and loses no data."""

from __future__ import annotations

from pathlib import Path

import pytest

from kickstand import Store, jobs, open_tables
from kickstand.plans.changes import change_log
from kickstand.plans.changes.layout import filter_bookings
from kickstand.plans.loading.reload import load_export, load_tables
from kickstand.plans.reports import catalog
from tests.building import (
    booking,
    branch,
    change,
    csv_lines,
    customer,
    manual_entry,
    star,
    write_export,
    write_source,
    write_table,
)
from tests.comparing import rows

CHANGE_LOG = [change(1, "delete", 1), change(2, "update", 2, total_amount=500)]

OVERWRITE_JOBS = {
    "full_reload": jobs.full_reload,
    "warehouse_run": lambda spark, *dirs: jobs.warehouse_run(spark.newSession(), *dirs),
    "load_tables": load_tables,
    "load_export": lambda spark, source, out_dir: load_export(
        spark, f"{source}/csv", out_dir
    ),
    "purge_of_the_source": jobs.purge_cancelled,
}


@pytest.mark.parametrize("replacement", OVERWRITE_JOBS)
def test_change_log_is_reapplied_after_fact_overwrite(
    spark, tmp_path, out_dir, replacement
):
    source = write_source(
        tmp_path, rental_changes=CHANGE_LOG, csv_lines=csv_lines({1: star()})
    )
    write_export(tmp_path / "csv", star())
    jobs.merge_rental_changes(spark, source, out_dir)
    OVERWRITE_JOBS[replacement](spark, source, out_dir)
    assert Store(spark, out_dir).read("fact_rental").count() == 2

    merged_df = jobs.merge_rental_changes(spark, source, out_dir)
    assert rows(merged_df, "rental_id", "total_amount", "last_change_id") == [
        (2, 500, 2)
    ]


@pytest.mark.parametrize(
    "job", [jobs.purge_cancelled, jobs.clustered_write, jobs.append_bookings]
)
def test_in_place_fact_update_preserves_merge_history(spark, tmp_path, out_dir, job):
    source = write_source(tmp_path, rental_changes=[change(1, "delete", 1, minutes=5)])
    jobs.merge_rental_changes(spark, source, out_dir)
    job(spark, out_dir, out_dir)
    write_table(
        tmp_path, "rental_changes", [change(2, "update", 1), change(3, "insert", 3)]
    )
    merged_df = jobs.merge_rental_changes(spark, source, out_dir)
    assert dict(rows(merged_df, "rental_id", "last_change_id")) == {2: None, 3: 3}


def test_partitioning_is_preserved_across_changes_and_loads(spark, tmp_path, out_dir):
    source = write_source(
        tmp_path,
        manual_rows=[manual_entry(1, "fact_rental", booking(3, status="cancelled"))],
        rental_changes=[change(1, "delete", 1)],
    )
    jobs.clustered_write(spark, source, out_dir)
    for job, input_dir, expected_count in [
        (jobs.append_bookings, out_dir, 3),
        (jobs.merge_rental_changes, out_dir, 2),
        (jobs.purge_cancelled, out_dir, 1),
        (load_tables, source, 2),
    ]:
        job(spark, input_dir, out_dir)
        january_df = filter_bookings(spark, out_dir, period=(20240101, 20240131))[
            "fact_rental"
        ]
        assert january_df.count() == expected_count
        assert all("booking_month=202401" in file for file in january_df.inputFiles())


def test_summary_stays_correct_across_alternating_merges_and_refreshes(
    spark, tmp_path, out_dir
):
    source = write_source(tmp_path)
    inserts = [
        change(3, "insert", 3, total_amount=7),
        change(4, "insert", 4, total_amount=900),
    ]
    for batch, expected in [
        (CHANGE_LOG, (1, 500)),
        (inserts, (3, 1407)),
        ([], (3, 1407)),
    ]:
        write_table(tmp_path, "rental_changes", batch)
        jobs.merge_rental_changes(spark, source, out_dir)
        summary_df = jobs.summary_refresh(spark, out_dir, out_dir)
        assert rows(summary_df, "total_bookings", "revenue_gross_eur") == [expected]


def test_summary_refresh_excludes_bookings_purged_after_merge(spark, tmp_path, out_dir):
    source = write_source(
        tmp_path, rental_changes=[change(1, "update", 1, status="cancelled")]
    )
    jobs.merge_rental_changes(spark, source, out_dir)
    jobs.purge_cancelled(spark, out_dir, out_dir)
    assert rows(jobs.summary_refresh(spark, out_dir, out_dir), "total_bookings") == [
        (1,)
    ]

    write_table(tmp_path, "rental_changes", [change(2, "update", 1, minutes=1)])
    assert rows(jobs.summary_refresh(spark, out_dir, out_dir), "total_bookings") == [
        (2,)
    ]


def test_summary_refresh_applies_batches_and_detects_source_changes(
    spark, tmp_path, out_dir
):
    def refresh_summary() -> list[tuple]:
        summary_df = jobs.summary_refresh(spark, source, out_dir)
        return sorted(
            rows(summary_df, "pickup_province", "total_bookings", "revenue_gross_eur")
        )

    source = write_source(tmp_path, rental_changes=CHANGE_LOG)
    assert refresh_summary() == [("P1", 1, 500)]
    write_table(
        tmp_path, "rental_changes", [change(3, "update", 2, minutes=1, total_amount=40)]
    )
    assert refresh_summary() == [("P1", 1, 40)]
    write_table(tmp_path, "fact_rental", [booking(8), booking(9, branch_pickup_id=4)])
    assert refresh_summary() == [("P1", 2, 161)]
    write_table(tmp_path, "dim_branch", [branch(4, province_id=2)])
    assert refresh_summary() == [("P1", 2, 161), ("P2", 1, 121)]


def test_no_valid_delivery_returns_empty_report_and_preserves_tables(
    spark, tmp_path, out_dir
):
    session = spark.newSession()
    invalid_delivery = star(fact_rental=[booking(1, customer_id=404)])
    for name, delivery, expected_count in [
        ("sound", star(), 1),
        ("faulty", invalid_delivery, 0),
    ]:
        source = write_source(tmp_path / name, csv_lines=csv_lines({1: delivery}))
        assert jobs.warehouse_run(session, source, out_dir).count() == expected_count
        assert session.table("fact_rental").count() == 2


def test_restart_picks_up_repaired_delivery(spark, tmp_path, out_dir, monkeypatch):
    def interrupt(*args):
        raise InterruptedError

    session = spark.newSession()
    incomplete_delivery = star(
        fact_rental=[booking(n, customer_id=4) for n in range(5)]
    )
    source = write_source(
        tmp_path, csv_lines=csv_lines({1: star(), 2: incomplete_delivery})
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("kickstand.plans.reports.warehouse.write_analyses", interrupt)
        jobs.warehouse_run(session, source, out_dir)

    write_table(tmp_path, "csv_lines", csv_lines({2: {"dim_customer": [customer(4)]}}))
    assert rows(jobs.warehouse_run(session, source, out_dir), "total_bookings") == [
        (5,)
    ]


def test_store_works_after_oldest_version_is_deleted(spark, out_dir):
    store = Store(spark, out_dir)
    for row_count in (1, 2, 3):
        store.save("a", spark.range(row_count))
    Path(out_dir, "_versions", "00000001.json").unlink()
    assert store.read("a").count() == 3
    store.save("a", spark.range(99))
    assert (store.version().number, store.read("a").count()) == (4, 99)


def test_catalog_objects_reflect_each_job_without_reregistration(
    spark, tmp_path, out_dir
):
    def query_metrics() -> tuple:
        aggregates = "sum(total_bookings), any_value(net)"
        subquery = "SELECT total_bookings, fn_rental_net_revenue(2) AS net FROM vw_rental_summary"
        return tuple(reader.sql(f"SELECT {aggregates} FROM ({subquery})").first())

    bookings = [booking(1), booking(2, subtotal=30), booking(3, status="cancelled")]
    lines = csv_lines({1: star(fact_rental=bookings)})
    source = write_source(tmp_path, csv_lines=lines)
    reader = spark.newSession()
    load_tables(spark, source, out_dir)
    jobs.register_views(reader, out_dir)
    assert query_metrics() == (2, 100)

    jobs.full_reload(spark, source, out_dir)
    assert query_metrics() == (3, 30)
    jobs.purge_cancelled(spark, out_dir, out_dir)
    assert query_metrics() == (2, 30)
    jobs.clustered_write(spark, out_dir, out_dir)
    assert query_metrics() == (2, 30)
    assert all(
        "booking_month=202401" in file
        for file in reader.table("fact_rental").inputFiles()
    )
    Store(spark, out_dir).restore(1)
    assert query_metrics() == (2, 100)


def test_interrupted_lifecycle_can_be_rerun(spark, tmp_path, out_dir, monkeypatch):
    def interrupt(*args):
        raise InterruptedError

    session = spark.newSession()
    source = write_source(
        tmp_path,
        csv_lines=csv_lines({1: star(fact_rental=[booking(7)])}),
        rental_changes=[change(n, "insert", n, status="cancelled") for n in (3, 4, 5)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("kickstand.plans.reports.warehouse.purge_cancelled", interrupt)
        jobs.warehouse_lifecycle(session, source, out_dir)
    assert session.table("fact_rental").count() == 5

    stages = jobs.warehouse_lifecycle(session, source, out_dir).where(
        "object_name = 'fact_rental'"
    )
    assert sorted(rows(stages, "stage_no", "row_count")) == list(
        enumerate([1, 2, 5, 2, 2, 5], 1)
    )


def test_lifecycle_copies_tables_and_validates_change_log_once(
    spark, tmp_path, out_dir
):
    bookings = [booking(n) for n in (1, 2, 2, 3, 3, None)] + [
        booking(4, status="cancelled")
    ]
    log = [
        *CHANGE_LOG,
        *CHANGE_LOG,
        change(3, "insert", 5, customer_id=404),
        change(4, None, 3),
    ]
    source = write_source(tmp_path, fact_rental=bookings, rental_changes=log)
    report_df = jobs.warehouse_lifecycle(spark.newSession(), source, out_dir)
    stages = rows(
        report_df.where("object_name = 'fact_rental'"), "stage_no", "row_count"
    )
    assert sorted(stages) == list(enumerate([0, 7, 5, 4, 7, 5], 1))
    assert rows(Store(spark, out_dir).read("unsound_changes"), "change_id") == [(3,)]

    # fact_rental is written by the initial load, both merges and the purge.
    write_counts = {
        "dim_customer": 1,
        "merged_changes": 1,
        "unsound_changes": 1,
        "fact_rental": 4,
    }
    assert {
        name: len(list(Path(out_dir, name).iterdir())) for name in write_counts
    } == write_counts


def test_lifecycle_report_matches_catalog_state_after_each_stage(
    spark, tmp_path, monkeypatch
):
    def record_snapshot(session):
        snapshots.append(rows(original_probe(session).drop("object_kind")))
        return original_probe(session)

    bookings = [booking(n) for n in (1, 2, 3, 3, None)]
    bookings += [
        booking(4, status="cancelled"),
        booking(5, status=None),
        booking(6, customer_id=None),
    ]
    source = write_source(
        tmp_path,
        dim_customer=[customer(1), customer(1), customer(None)],
        dim_promo=[],
        fact_rental=[*bookings, booking(7, subtotal=None)],
        rental_changes=CHANGE_LOG,
    )
    snapshots = []
    original_probe = catalog.probe_names
    monkeypatch.setattr(catalog, "probe_names", record_snapshot)
    report_df = jobs.warehouse_lifecycle(spark.newSession(), source).drop("stage")
    expected = [
        (n, *row) for n, snapshot in enumerate(snapshots, 1) for row in snapshot
    ]
    assert rows(report_df) == expected and len(expected) == 72


def test_load_copies_only_tables_not_written_by_store(spark, tmp_path):
    data_dir = write_source(tmp_path)
    first_load = load_tables(spark, data_dir, data_dir, check=False)
    assert first_load.stored("dim_customer").paths != [
        f"file:{data_dir}/dim_customer.parquet"
    ]

    modified_tables = first_load.replace(
        fact_rental=first_load["fact_rental"].where("rental_id = 1"),
        dim_promo=first_load.stored("dim_promo").select(["promo_id"]),
    )
    second_load = load_tables(spark, modified_tables, data_dir, check=False)
    assert second_load.stored("dim_customer") == first_load.stored("dim_customer")
    assert rows(second_load["fact_rental"], "rental_id") == [(1,)]
    assert sorted(rows(second_load["dim_promo"], "promo_id", "code")) == [
        (1, None),
        (2, None),
    ]


def test_merge_ignores_validation_results_staged_before_another_merge(
    spark, tmp_path, out_dir
):
    source = write_source(tmp_path / "early", rental_changes=CHANGE_LOG)
    later_source = write_source(
        tmp_path / "late", rental_changes=[change(3, "update", 1, minutes=1)]
    )
    validated = change_log.stage_validated_changes(
        Store(spark, out_dir), open_tables(spark, source)
    )
    jobs.merge_rental_changes(spark, later_source, out_dir)
    merged_df = jobs.merge_rental_changes(spark, source, out_dir, validated)
    assert sorted(rows(merged_df, "rental_id", "last_change_id")) == [(1, 3), (2, 2)]


def test_what_if_session_does_not_modify_source_files(spark, tmp_path):
    def read_all_files() -> dict[Path, bytes]:
        return {
            file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
        }

    source = write_source(
        tmp_path, fact_rental=[booking(1, status="cancelled", damage_fee=5)]
    )
    files_before = read_all_files()
    assert sorted(rows(jobs.what_if_session(spark, source))) == [
        ("delete", "rentals_remaining", 1, 0, 1),
        ("insert", "promo_999", 0, 1, 0),
        ("update", "available", 3, 2, 3),
        ("update", "maintenance", 0, 1, 0),
    ]
    assert read_all_files() == files_before
