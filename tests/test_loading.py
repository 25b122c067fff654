"""Test the tables written by the loading jobs. Malformed CSV lines are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from kickstand import Store, jobs, open_tables
from kickstand.operators.audit import RuleViolation
from kickstand.plans.loading import reload
from kickstand.plans.loading.quarantine import read_loaded_tables
from kickstand.schema import RULES, STAR_TABLES
from kickstand.sources.deliveries import read_csv
from tests.building import (
    booking,
    csv_lines,
    province,
    star,
    write_export,
    write_source,
)
from tests.comparing import rows


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_load_export_preserves_schema_and_rows(spark, tmp_path, out_dir, ending):
    reload.load_export(spark, write_export(tmp_path / "csv", star(), ending), out_dir)
    loaded = open_tables(spark, out_dir)
    for name, records in star().items():
        assert loaded[name].dtypes == list(STAR_TABLES[name].types.items())
        assert sorted(rows(loaded[name])) == [tuple(row.values()) for row in records]


def test_invalid_row_rejects_export_and_preserves_existing_tables(
    spark, tmp_path, out_dir
):
    reload.load_export(spark, write_export(tmp_path / "good", star()), out_dir)
    invalid_tables = star(fact_rental=[booking(7), booking(8, promo_id="2.5")])
    with pytest.raises(RuleViolation, match=r"fact_rental unreadable:value \(1\)"):
        reload.load_export(
            spark, write_export(tmp_path / "bad", invalid_tables), out_dir
        )
    assert sorted(rows(open_tables(spark, out_dir)["fact_rental"], "rental_id")) == [
        (1,),
        (2,),
    ]


def test_read_csv_parses_values_strictly(spark, tmp_path):
    def round_trip(promo_id: str) -> list[tuple]:
        folder = write_export(
            tmp_path / promo_id, {"fact_rental": [booking(1, promo_id=promo_id)]}
        )
        return rows(
            read_csv(spark, f"{folder}/fact_rental.csv", STAR_TABLES["fact_rental"])
        )

    assert round_trip("2.0") == [tuple(booking(1, promo_id=2).values())]
    with pytest.raises(PySparkException, match="value promo_id in 1,B1,"):
        round_trip("2.5")


def test_modified_tables_are_stored_only_if_validation_passes(spark, tmp_path, out_dir):
    tables = open_tables(spark, write_source(tmp_path))
    modified_tables = tables.replace(
        fact_rental=tables["fact_rental"].drop("deposit_status")
    )
    stored = reload.load_tables(spark, modified_tables, out_dir)
    assert rows(stored["fact_rental"], "deposit_status") == [("held",), ("held",)]

    tables_with_orphans = stored.replace(
        dim_promo=stored["dim_promo"].where("promo_id = 1")
    )
    with pytest.raises(RuleViolation, match=r"fact_rental foreign_key:promo_id \(1\)"):
        reload.load_tables(spark, tables_with_orphans, out_dir)
    assert open_tables(spark, out_dir)["dim_promo"].count() == 2


def test_typed_load_writes_malformed_lines_to_rejects(spark, tmp_path, out_dir):
    lines = [booking(n, promo_id=text) for n, text in enumerate(["", "2.0", "2.5"])] + [
        "1,2",
        '"',
    ]
    source = write_source(tmp_path, csv_lines=csv_lines({1: {"fact_rental": lines}}))
    loaded_df = jobs.csv_typed_load(spark, source, out_dir)
    assert dict(rows(loaded_df, "rental_id", "promo_id")) == {0: None, 1: 2}
    rejects_df = Store(spark, out_dir).read("fact_rental_rejects")
    assert dict(rows(rejects_df, "reason", "column_name")) == {
        "value": "promo_id",
        "field_count": None,
        "quoting": None,
    }


def test_full_reload_records_rejection_reasons_and_is_idempotent(
    spark, samples, out_dir
):
    source = str(samples / "sf0.001")
    store = Store(spark, out_dir)
    first_run = sorted(rows(jobs.full_reload(spark, source, out_dir)))
    assert sorted(rows(jobs.full_reload(spark, source, out_dir))) == first_run

    final_counts = {
        name: count for delivery, name, _, _, count in first_run if delivery == 3
    }
    assert {name: store.read(name).count() for name in STAR_TABLES} == final_counts
    violations_df = store.read("load_findings").where(
        "violations > 0 AND kind <> 'unreadable'"
    )
    assert sorted(
        rows(violations_df, "delivery_id", "table_name", "kind", "rule")
    ) == sorted((3, rule.table, rule.kind, rule.name) for rule in RULES)
    assert store.read("load_rejects").count() == jobs.csv_rejects(spark, source).count()


def test_interrupted_or_rejected_reload_preserves_tables(
    spark, tmp_path, out_dir, monkeypatch
):
    def run_reload(name: str, tables: dict):
        source = write_source(tmp_path / name, csv_lines=csv_lines({1: tables}))
        return jobs.full_reload(spark, source, out_dir).where(
            "table_name = 'fact_rental'"
        )

    def interrupt_publish(*args, **kwargs):
        raise InterruptedError

    run_reload("first", star())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "publish", interrupt_publish)
        run_reload("second", star(fact_rental=[]))
    summary_df = run_reload("third", star(fact_rental=[booking(5)] * 3))
    assert rows(summary_df, "rows_offered", "accepted", "rows_stored") == [
        (3, False, 2)
    ]


def test_quarantine_cascades_from_province_to_bookings(spark, tmp_path, out_dir):
    delivery = star(
        dim_province=[province(1), province(2, autonomous_community=None)],
        fact_rental=[booking(1), booking(1), booking(2, branch_return_id=3)],
    )
    jobs.quarantine_load(
        spark, write_source(tmp_path, csv_lines=csv_lines({4: delivery})), out_dir
    )
    quarantine_df = Store(spark, out_dir).read("quarantine")
    assert sorted(rows(quarantine_df, "table_name", "outcome", "broken_rules")) == [
        ("dim_branch", "orphaned", ["foreign_key:province_id"]),
        ("dim_province", "invalid", ["not_null:autonomous_community"]),
        ("fact_rental", "orphaned", ["foreign_key:branch_return_id"]),
        ("fact_rental", "repeated", []),
    ]
    assert ("2,P2,",) in rows(quarantine_df, "line_text")

    loaded = read_loaded_tables(spark, out_dir, 4)
    assert rows(loaded["fact_rental"]) == [tuple(booking(1).values())]
    assert jobs.warehouse_audit(spark, loaded).where("violations > 0").count() == 0
