"""Tests for shuffle volume, write volume and per-task data size."""

from __future__ import annotations

import gzip
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from kickstand import Store, jobs, open_tables
from kickstand.operators import groups, joins
from kickstand.operators.changes import validate_changes, validate_change_log
from kickstand.operators.frames import create_small_dataframe
from kickstand.plans.analyses import profile
from kickstand.plans.loading.reload import stage_latest_valid_delivery
from kickstand.plans.reports import catalog
from kickstand.sources import deliveries
from tests.awkward import generate_edge_case_tables
from tests.building import booking, change, csv_lines, customer, star, write_source
from tests.comparing import assert_matches_sql, rows


def session_with_broadcast_threshold(spark, threshold: str):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return session


def get_executed_plan_nodes(df: DataFrame, node_name: str) -> list:
    """Execute the DataFrame and return the physical plan nodes named `node_name`."""

    def walk(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return [node for node in walk(plan) if node.nodeName().strip() == node_name]


def count_shuffled_rows(df: DataFrame, column_name: str) -> int:
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_plan_nodes(df, "Exchange")
        if column_name in list(node.schema().fieldNames())
    )


def test_merge_validates_without_shuffling_changes_and_shuffles_few_bookings(
    spark, tmp_path, monkeypatch
):
    def spy_parquet(writer, path):
        shuffle_counts.append(count_shuffled_rows(writer._df, "booking_reference"))
        original_parquet(writer, path)

    ids = range(1, 4001)
    updates = [
        change(n, "update", n, customer_id=-n if n % 2 else n) for n in range(1, 101)
    ]
    source = write_source(
        tmp_path,
        dim_customer=[customer(n) for n in ids],
        fact_rental=[booking(n, customer_id=n) for n in ids],
        rental_changes=updates
        + [change(100 + n, "insert", -(n**5), minutes=n) for n in ids],
    )
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    merged_df = jobs.merge_rental_changes(
        session_with_broadcast_threshold(spark, "2k"), source
    )
    assert_matches_sql(merged_df.toArrow(), "merge_rental_changes", source)
    assert 0 < sum(shuffle_counts) < 400


def test_validation_by_unmatched_keys_matches_full_dimension_lookup(spark, tmp_path):
    source = write_source(tmp_path, **generate_edge_case_tables(seed=3))
    tables = open_tables(spark, source)
    no_broadcast_tables = open_tables(
        session_with_broadcast_threshold(spark, "-1"), source
    )
    expected = sorted(
        rows(validate_changes(tables["rental_changes"], tables)), key=repr
    )
    assert sorted(rows(validate_change_log(no_broadcast_tables)), key=repr) == expected
    assert "foreign_key:" in repr(expected)


@pytest.mark.parametrize("most_words", [1, 1000])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(joins, "MOST_WORDS", most_words)
    session = session_with_broadcast_threshold(spark, "-1")
    input_ids = [None, None, 7, 9, *range(-300, 300)]
    excluded_ids = [None, 9, 2**40, *range(-300, 300, 3)]
    unmatched_df = joins.bloom_anti_join(
        create_small_dataframe(session, [(n,) for n in input_ids], "id int"),
        create_small_dataframe(session, [(n,) for n in excluded_ids], "id bigint"),
        "id",
    )
    expected = [(n,) for n in input_ids if n is None or n % 3]
    assert sorted(rows(unmatched_df), key=repr) == sorted(expected, key=repr)


def test_sql_views_join_small_dimensions_without_shuffling_bookings(spark, tmp_path):
    session = session_with_broadcast_threshold(spark, "10k")
    catalog.create_catalog_objects(
        session, write_source(tmp_path, fact_rental=[booking(n) for n in range(5000)])
    )
    for name in catalog.VIEWS:
        assert count_shuffled_rows(session.table(name), "branch_pickup_id") == 0


def test_lifecycle_stages_reuse_scans_of_unchanged_tables(spark, tmp_path, monkeypatch):
    def spy_collect(df):
        if "object_name" in df.columns:
            probe_dfs.append(df)
        return original_collect(df)

    session = spark.newSession()
    df_class = type(spark.range(0))
    source = write_source(
        tmp_path, rental_changes=[change(1, "insert", 3, status="cancelled")]
    )
    probe_dfs, original_collect = [], df_class.collect
    with monkeypatch.context() as patch:
        patch.setattr(df_class, "collect", spy_collect)
        jobs.warehouse_lifecycle(session, source)

    scans = [
        scan for df in probe_dfs for scan in get_executed_plan_nodes(df, "Scan parquet")
    ]
    scan_counts = Counter(
        Path(scan.relation().inputFiles()[0]).parts[-3] for scan in scans
    )
    # dim_customer is counted once and joined once. Four catalog objects each scan four fact versions.
    assert (scan_counts["dim_customer"], scan_counts["fact_rental"]) == (2, 16)


def test_delivery_files_and_staged_tables_are_compressed(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setitem(deliveries.GZIP_WRITE_OPTIONS, "maxRecordsPerFile", "4")
    delivery = star(fact_rental=[booking(n) for n in range(9)])
    source = write_source(tmp_path, csv_lines=csv_lines({1: delivery}))
    staged = stage_latest_valid_delivery(
        Store(spark, out_dir), open_tables(spark, source)["csv_lines"]
    )
    assert staged["fact_rental"].count(spark) == 9

    csv_files = Path(out_dir).glob("csv/*/table_name=fact_rental/*/part-*")
    assert sorted(
        gzip.decompress(file.read_bytes()).count(b"\n") for file in csv_files
    ) == [2, 4, 4]
    parquet_metadata = map(
        pq.read_metadata, Path(out_dir).glob("fact_rental/**/*.parquet")
    )
    assert {meta.row_group(0).column(0).compression for meta in parquet_metadata} == {
        "ZSTD"
    }


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200, raising=False)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20, raising=False)


def test_rental_enriched_spreads_hot_customer_key_across_partitions(
    spark, tmp_path, tiny_tasks
):
    ids = range(1, 4001)
    source = write_source(
        tmp_path,
        dim_customer=[customer(n) for n in ids if n % 10],
        fact_rental=[booking(n, customer_id=1 if n % 2 else n) for n in ids],
    )
    enriched_df = jobs.rental_enriched(
        session_with_broadcast_threshold(spark, "10k"), source
    )
    partition_sizes = Counter(
        rows(enriched_df.selectExpr("*", "spark_partition_id() AS task"), "task")
    )
    assert max(partition_sizes.values()) < 500
    assert_matches_sql(enriched_df.toArrow(), "rental_enriched", source)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_handles_null_duplicate_and_unmatched_keys(spark, tiny_tasks, how):
    session = session_with_broadcast_threshold(spark, "-1")
    left_rows = [(n, (1, 2, None, n)[n % 4]) for n in range(600)]
    left_df = create_small_dataframe(
        session, [*left_rows, *left_rows[:9], (None, 1)], "id bigint, key bigint"
    )
    right_rows = [(1, "a"), (1, "b"), (None, "c"), (7, "d"), (-1, "e")]
    right_df = create_small_dataframe(session, right_rows, "key bigint, name string")
    salted_df = joins.salted_join(left_df, right_df, "key", "id", left_df, how)
    expected_df = left_df.join(right_df, "key", how)
    assert salted_df.dtypes == expected_df.dtypes
    assert Counter(rows(salted_df)) == Counter(rows(expected_df))


def april_booking(
    rental_id: int | None,
    motorcycle_id: int | None,
    pickup_day: int,
    return_day: int,
    **overrides,
) -> dict:
    dates = {
        "pickup_date_key": 20240400 + pickup_day,
        "return_date_key": 20240400 + return_day,
    }
    return booking(rental_id, motorcycle_id=motorcycle_id, **dates | overrides)


def test_double_booking_detection_shuffles_bookings_once(spark, tmp_path):
    bookings = [
        april_booking(n, n % 100, 1 + n % 23, 2 + n % 23 + n % 7) for n in range(400)
    ]
    source = write_source(tmp_path, fact_rental=bookings)
    double_booked_df = jobs.double_booked_motorcycles(spark, source)
    assert count_shuffled_rows(double_booked_df, "motorcycle_id") == len(bookings)
    assert 0 < double_booked_df.count() < len(bookings)
    assert_matches_sql(double_booked_df.toArrow(), "double_booked_motorcycles", source)


def test_split_hot_keys_isolates_skew_and_scales_partition_count(spark, tiny_tasks):
    skewed_df = spark.range(10_000).selectExpr(
        "IF(id % 5 = 0, 0, nullif(id, 1)) AS key"
    )
    regular_df, hot_df = groups.split_hot_keys(skewed_df, "key", skewed_df, growth=2)
    partition_sizes = Counter(rows(regular_df.selectExpr("spark_partition_id()")))
    assert partition_sizes.total() == 7999 and max(partition_sizes.values()) < 150
    assert rows(hot_df) == [(0,)] * 2000


@pytest.mark.parametrize("hot_above", [1, 4, 100])
def test_double_booking_edge_cases_at_any_skew_threshold(
    spark, tmp_path, monkeypatch, hot_above
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", hot_above)
    bookings = [
        april_booking(1, 1, 1, 20),
        april_booking(2, 1, 2, 3),
        april_booking(None, 1, 10, 12),
        april_booking(3, 1, 20, 22),
        april_booking(4, 1, 5, 5),
        april_booking(5, 1, 9, 4),
        april_booking(6, 1, 1, 99),
        april_booking(7, 1, 1, 20, status=None),
        april_booking(8, 1, 1, 20, pickup_date_key=None),
        *[april_booking(9, 2, 1, 3)] * 2,
        april_booking(9, 2, 7, 8),
        april_booking(10, 3, 1, 3),
        *[april_booking(n, None, 1, 3) for n in range(11, 20)],
    ]
    double_booked_df = jobs.double_booked_motorcycles(
        spark, write_source(tmp_path, fact_rental=bookings)
    )
    expected = [(1, 2), (2, 1), (None, 1), (9, 1), (9, 1)]
    assert Counter(rows(double_booked_df, "rental_id", "clashes")) == Counter(expected)


def test_column_profile_scales_task_count_with_data_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profile, "CELLS_PER_PARTITION", 400, raising=False)
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    conf_before = session.conf.getAll
    source = write_source(tmp_path, fact_rental=[booking(n) for n in range(2000)])

    sc.setLocalProperty("spark.jobGroup.id", source)
    try:
        result = jobs.column_profile(session, source).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(source))
    stages = [
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    ]
    task_counts = {stage.numTasks for stage in stages if stage}

    # Each table is one small file, so scanning its columns separately takes one task per column.
    assert result.num_rows in task_counts
    assert max(task_counts) >= 2000 * 24 // 400
    assert session.conf.getAll == conf_before
    assert_matches_sql(result, "column_profile", source)
