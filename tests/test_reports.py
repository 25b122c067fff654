"""Test the SQL catalog, report outputs and CLI."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from kickstand import Store, cli, jobs, open_tables
from kickstand.plans.loading.reload import empty_star_schema
from kickstand.plans.reports import catalog, exploration
from kickstand.schema import STAR_TABLES
from kickstand.sources.deliveries import read_csv
from tests.awkward import generate_edge_case_tables
from tests.building import (
    booking,
    branch,
    csv_lines,
    customer,
    star,
    write_export,
    write_source,
)
from tests.comparing import assert_matches_sql, rows


def test_catalog_registers_tables_views_function_and_descriptions(spark, tmp_path):
    session = spark.newSession()
    catalog.drop_catalog_objects(session)
    catalog.create_catalog_objects(session, write_source(tmp_path / "earlier"))
    fact_rows = [booking(1, discount_amount=10), booking(2, status="no_show")]
    catalog.create_catalog_objects(
        session, write_source(tmp_path / "later", fact_rental=fact_rows)
    )

    lookup_query = (
        "SELECT id, fn_rental_net_revenue(id) FROM VALUES 1, 2, 404, NULL AS asked (id)"
    )
    assert dict(rows(session.sql(lookup_query))) == {1: 90, 2: 0, 404: 0, None: 0}
    view_query = (
        "SELECT rental_id, fn_rental_net_revenue(rental_id) FROM vw_rental_enriched"
    )
    assert dict(rows(session.sql(view_query))) == {1: 90, 2: 0}
    assert rows(session.sql("SELECT lost_booking_rate_pct FROM vw_rental_summary")) == [
        (50,)
    ]

    comments = dict(rows(session.sql("DESCRIBE fact_rental"), "col_name", "comment"))
    assert "VAT" in comments["total_amount"]
    for name, definition in (STAR_TABLES | catalog.VIEWS).items():
        assert session.catalog.getTable(name).description == definition.description
    function_info = rows(
        session.sql(f"DESCRIBE FUNCTION EXTENDED {catalog.FUNCTION_NAME}")
    )
    assert any("Net revenue of a booking" in line for (line,) in function_info)

    catalog.drop_catalog_objects(session)
    assert not session.catalog.tableExists("fact_rental")
    assert not session.catalog.functionExists(catalog.FUNCTION_NAME)


def test_published_database_and_descriptions_are_visible_across_sessions(
    spark, tmp_path, out_dir
):
    Store(spark, out_dir).publish(empty_star_schema())
    catalog.create_catalog_objects(spark.newSession(), out_dir, "rentals")
    assert spark.table("rentals.fact_rental").dtypes == list(
        STAR_TABLES["fact_rental"].types.items()
    )

    source = write_source(tmp_path, **generate_edge_case_tables(seed=6))
    catalog.create_catalog_objects(spark.newSession(), source, "rentals")
    new_session = spark.newSession()
    for job in "rental_enriched", "rental_summary":
        assert_matches_sql(
            new_session.table(f"rentals.vw_{job}").toArrow(), job, source
        )
    assert rows(new_session.sql("SELECT rentals.fn_rental_net_revenue(-404)")) == [(0,)]
    for name, definition in (STAR_TABLES | catalog.VIEWS).items():
        assert (
            new_session.catalog.getTable(f"rentals.{name}").description
            == definition.description
        )


def test_catalog_creation_fails_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        catalog.create_catalog_objects(spark.newSession(), str(tmp_path))


def test_catalog_registers_dataframe_sources(spark, tmp_path):
    session = spark.newSession()
    tables = open_tables(session, write_source(tmp_path))
    session.range(7).createTempView("fact_rental")
    catalog.create_catalog_objects(
        session, tables.replace(fact_rental=tables["fact_rental"].where("promo_id = 2"))
    )
    assert rows(session.table("fact_rental"), "rental_id") == [(2,)]


def test_analyses_using_shared_aggregates_match_standalone_results(
    spark, tmp_path, out_dir
):
    source = write_source(tmp_path, **generate_edge_case_tables(seed=7))
    jobs.eda_report_run(spark, source, out_dir)
    for name, analysis in exploration.ANALYSES.items():
        stored_df = Store(spark, out_dir).read(name)
        standalone_df = analysis(spark, source)
        assert stored_df.dtypes == standalone_df.dtypes
        assert sorted(rows(stored_df), key=repr) == sorted(
            rows(standalone_df), key=repr
        )


def test_csv_export_masks_pii_writes_headers_and_can_be_reloaded(
    spark, tmp_path, out_dir
):
    customers = [customer(1, first_name="Secret", phone="555"), customer(2)]
    branches = [
        branch(1, address=' Quay\r\n"1", \\ '),
        branch(2, city="#"),
        branch(3, city=""),
    ]
    source = write_source(
        tmp_path, dim_customer=customers, dim_branch=branches, dim_promo=[]
    )
    for _ in range(2):
        lines_df = jobs.masked_csv_export(spark, source, out_dir)
    assert sorted(rows(lines_df.where("table_name = 'dim_customer'"), "line_text")) == [
        ("1,Name1,Surname1,customer1@example.com,+34 610000001,ES,False,20240101",),
        ("2,Name2,Surname2,customer2@example.com,,ES,False,20240101",),
    ]
    assert not any(
        b"Secret" in file.read_bytes() for file in Path(out_dir).glob("*/*/*.csv")
    )

    published = Store(spark, out_dir).version().tables
    for name, table in STAR_TABLES.items():
        (folder,) = published[f"{name}_csv"].paths
        files = list(Path(folder.removeprefix("file:")).glob("*.csv"))
        assert {file.read_text().splitlines()[0] for file in files} == {
            ",".join(table.columns)
        }
    loaded_df = read_csv(
        spark, published["dim_branch_csv"].paths[0], STAR_TABLES["dim_branch"]
    )
    assert sorted(rows(loaded_df, "branch_id", "city", "address")) == [
        (1, "Town", ' Quay  "1", \\ '),
        (2, "#", 'Quay 2, "rear"'),
        (3, None, 'Quay 3, "rear"'),
    ]


def test_executive_report_renders_as_markdown(spark, tmp_path, out_dir):
    customers = [customer(1, first_name="*Sam*\n"), customer(2)]
    fact_rows = [booking(1, total_amount=1234)]
    source = write_source(tmp_path, dim_customer=customers, fact_rental=fact_rows)
    jobs.executive_report(spark, source, out_dir)
    lines = [line for (line,) in rows(Store(spark, out_dir).read("executive_report"))]
    assert {
        "- Bookings: 1 (1 completed, 0 active, 0 cancelled, 0 no-show)",
        "- With a promotion: 0.00%",
        "1. 2024-01: €1,234.00",
        r"1. \*Sam\* Last1: €1,234.00",
        "1. Acme Zip: 1 bookings",
    } <= set(lines)


def test_failed_stage_publishes_nothing_and_rerun_resumes(
    spark, tmp_path, out_dir, monkeypatch
):
    def interrupt_analysis(spark, source):
        raise InterruptedError

    source = write_source(tmp_path, csv_lines=csv_lines({1: star()}))
    store = Store(spark, out_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(exploration.ANALYSES, "table_row_counts", interrupt_analysis)
        jobs.warehouse_run(spark, source, out_dir)
    assert not store.version().tables.keys() & exploration.ANALYSES.keys()
    loaded_files = store.version().tables["fact_rental"]

    assert rows(jobs.warehouse_run(spark, source, out_dir), "total_bookings") == [(2,)]
    assert store.version().tables["fact_rental"] == loaded_files
    assert store.version().tables.keys() >= {*STAR_TABLES, *exploration.ANALYSES}
    assert (
        store.read("fact_rental").count()
        == store.read("gross_vs_net_revenue").count()
        == 2
    )


def test_cli_loads_queries_runs_and_restores(spark, tmp_path, out_dir, capsys):
    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    assert len(run_cli("list").splitlines()) == len(jobs.__all__)
    assert "fact_rental" in run_cli(
        "load", write_export(tmp_path / "csv", star()), out_dir
    )
    assert "242.00" in run_cli("sql", out_dir, "SELECT * FROM vw_rental_summary")
    assert "NO_PROMO" in run_cli("run", "promo_usage", out_dir, "--out", out_dir)
    assert Store(spark, out_dir).read("promo_usage").count() == 2
    run_cli("restore", out_dir, "1")
    assert "promo_usage" not in Store(spark, out_dir).version().tables
    with pytest.raises(SystemExit, match="not a streaming job"):
        cli.main(["run", "promo_usage", out_dir, "--trigger", "1 minute"])
