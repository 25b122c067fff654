"""Test the physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import contextlib
import io
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from kickstand import Store, jobs, open_tables
from kickstand.operators.changes import validate_changes
from kickstand.operators.frames import create_small_dataframe
from kickstand.plans.analyses.views import with_net_revenue
from kickstand.plans.changes.layout import filter_bookings, write_clustered
from kickstand.plans.reports.exploration import ANALYSES
from kickstand.schema import STAR_TABLES
from kickstand.sources import deliveries


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def as_if_huge(spark):
    """Return a session that simulates large inputs: no auto-broadcast and tiny AQE thresholds."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.shuffle.partitions": "40",
    }.items():
        session.conf.set(key, value)
    return session


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_need_no_broadcast_cross_join_or_python_udf(as_if_huge, sample, name):
    plan = get_query_plan(ANALYSES[name](as_if_huge, sample))
    assert not re.search("Broadcast|Cartesian|Python|Pandas|Arrow", plan)


def test_top_customers_pushes_down_status_filter_and_prunes_columns(as_if_huge, sample):
    plan = get_query_plan(jobs.top_customers(as_if_huge, sample))
    (scan,) = [line for line in plan.splitlines() if "fact_rental" in line]
    assert "EqualTo(status,completed)" in scan
    assert "struct<customer_id:bigint,total_amount:decimal(12,2),status:string>" in scan


def test_top_customers_aggregates_before_join_and_ranks_after_limit(as_if_huge, sample):
    plan = get_query_plan(jobs.top_customers(as_if_huge, sample))
    nodes = re.findall("Window|TakeOrdered|SortMergeJoin|partial_sum|fact_rental", plan)
    assert nodes == [
        "Window",
        "TakeOrdered",
        "SortMergeJoin",
        "partial_sum",
        "fact_rental",
    ]
    assert "SinglePartition" not in plan


def test_rental_enriched_prunes_joins_for_unselected_columns(spark, sample):
    columns = ["rental_id", "pickup_province", "net_before_tax", "customer_id"]
    pruned_df = jobs.rental_enriched(spark, sample, columns)
    assert get_query_plan(pruned_df).count("FileScan") == 3
    expected_df = jobs.rental_enriched(spark, sample).select(columns)
    assert sorted(pruned_df.collect()) == sorted(expected_df.collect())


def test_warehouse_audit_scans_each_table_once(as_if_huge, sample):
    plan = get_query_plan(jobs.warehouse_audit(as_if_huge, sample))
    assert plan.count("FileScan") == 9 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("table", ["fact_rental", "rental_changes"])
def test_row_level_joins_use_skew_join_for_hot_customer_key(as_if_huge, sample, table):
    tables = open_tables(as_if_huge, sample)
    hot_key_expr = "IF(rental_id % 3 = 0, 1, customer_id) AS customer_id"
    skewed_df = (
        tables[table].selectExpr("* EXCEPT (customer_id)", hot_key_expr).repartition(4)
    )
    if table == "fact_rental":
        joined_df = jobs.rental_enriched(
            as_if_huge, tables.replace(fact_rental=skewed_df)
        )
    else:
        joined_df = validate_changes(skewed_df, tables)
    joined_df.toArrow()
    assert "SortMergeJoin(skew=true) [customer_id" in get_query_plan(joined_df)


def test_single_month_report_prunes_other_partitions(as_if_huge, sample, out_dir):
    def build_report(source: str) -> DataFrame:
        july = filter_bookings(
            as_if_huge, source, period=(20240701, 20240731), branch_id=branch_id
        )
        return jobs.revenue_by_channel(as_if_huge, july)

    stored = write_clustered(
        open_tables(as_if_huge, sample), Store(as_if_huge, out_dir)
    )
    branch_id = (
        stored["fact_rental"]
        .where("booking_date_key = 20240715")
        .first()
        .branch_pickup_id
    )
    plan = get_query_plan(build_report(out_dir))
    assert re.search(r"PartitionFilters: \[[^]]*booking_month#\d+L >= 202407", plan)
    assert f"EqualTo(branch_pickup_id,{branch_id})" in plan

    # Corrupt the other months' partitions so that reading any of them fails the test.
    for file in Path(out_dir).glob("fact_rental/*/booking_month=*/*.parquet"):
        if file.parent.name != "booking_month=202407":
            file.write_bytes(b"no longer Parquet")
    assert build_report(out_dir).collect() == build_report(sample).collect() != []


def test_eda_report_scans_fact_table_at_most_ten_times(spark, sample):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tables = open_tables(spark, sample)
    fact = tables["fact_rental"]
    jobs.eda_report_run(
        spark, tables.replace(fact_rental=fact.mapInArrow(count_rows, fact.schema))
    )
    assert fact.count() <= rows_read.value <= 10 * fact.count()


def test_quarantine_load_parses_each_table_once(spark, samples, monkeypatch):
    parse, parsed = deliveries.parse_lines, []
    monkeypatch.delattr(deliveries, "delivered_rows")
    monkeypatch.setattr(
        deliveries,
        "parse_lines",
        lambda lines, table: parsed.append(table) or parse(lines, table),
    )
    jobs.quarantine_load(spark, str(samples / "sf0.001"))
    assert sorted(table.name for table in parsed) == sorted(STAR_TABLES)


@pytest.mark.parametrize(
    "name",
    [
        "csv_rejects",
        "delivery_diff",
        *[n for n in jobs.__all__ if n.startswith("check_")],
    ],
)
def test_delivery_checks_scan_csv_lines_once(as_if_huge, sample, name):
    plan = get_query_plan(getattr(jobs, name)(as_if_huge, sample))
    assert len(re.findall("ReadSchema: .*line_text", plan)) == 1


def test_chained_scans_shuffle_rows_once(as_if_huge, sample):
    plan = get_query_plan(jobs.booking_status_history(as_if_huge, sample))
    # The subplans that carry state across partition boundaries are children of the joins, so they
    # are printed after the main input scan and their exchanges are not counted.
    assert plan.partition("Scan ExistingRDD")[0].count("Exchange") == 1


def test_small_id_lookup_does_not_shuffle_fact_table(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    ids_df = create_small_dataframe(session, [(1,), (2,), (3,)], "rental_id bigint")
    plan = get_query_plan(
        with_net_revenue(ids_df, open_tables(session, sample)["fact_rental"])
    )
    nodes = re.findall(r"Exchange hash|BroadcastHashJoin|FileScan", plan)
    assert nodes[nodes.index("FileScan") - 1] == "BroadcastHashJoin"
