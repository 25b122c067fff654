"""Tests that streaming jobs are independent of micro-batch boundaries and recover on restart."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kickstand import Store, jobs
from kickstand.operators.frames import create_small_dataframe
from kickstand.schema import RAW_INPUTS, to_ddl
from kickstand.sources.stored import Stored
from kickstand.streaming import live_table
from kickstand.streaming.patterns import within_session_gap_sql
from kickstand.streaming.repeats import deduplicate_locally
from tests.awkward import generate_edge_case_tables
from tests.building import NOON, change, write_source, write_table
from tests.comparing import assert_matches_sql, rows

STREAMING_JOBS = [name for name in jobs.__all__ if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_exactly_once_across_batches_and_crashes(
    spark, tmp_path, out_dir, monkeypatch, name
):
    job = getattr(jobs, name)
    original_publish = Store.publish
    tables = generate_edge_case_tables(seed=5)
    log = tables.pop("rental_changes")
    source = write_source(tmp_path, **tables)

    def crash_after_publishing(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise InterruptedError

    def crash_before_publishing(*args, **kwargs):
        raise InterruptedError

    crash_scenarios = [
        (log[:300], crash_after_publishing),
        (log[200:700], crash_before_publishing),
    ]
    for batch, crash in crash_scenarios:
        write_table(tmp_path, "rental_changes", batch)
        with monkeypatch.context() as patch:
            patch.setattr(Store, "publish", crash)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(spark, source, out_dir)
    write_table(tmp_path, "rental_changes", log[:50] + log[700:])
    assert_matches_sql(job(spark, source, out_dir).toArrow(), name, source)
    assert {
        table.batches for table in Store(spark, out_dir).version().tables.values()
    } == {3}


@pytest.mark.parametrize("name", ["stream_booking_state", "stream_quick_cancellations"])
def test_dedup_state_expiry_keeps_late_changes_from_custom_stream(
    spark, tmp_path, out_dir, name
):
    minutes_per_year = 365 * 24 * 60
    log = [
        change(1, "update", 7, 5, status="cancelled"),
        change(2, "insert", 8, minutes_per_year),
    ]
    source = write_source(tmp_path, rental_changes=log)
    stream_reader = spark.readStream.schema(to_ddl(RAW_INPUTS["rental_changes"]))
    tables = {
        "rental_changes": stream_reader.parquet(f"{source}/rental_changes.parquet")
    }
    job = partial(getattr(jobs, name), spark, tables, out_dir, forget_after="1 day")
    job()
    write_table(tmp_path, "rental_changes", [*log, change(3, "insert", 7)])
    assert_matches_sql(job().toArrow(), name, source)


def test_local_deduplication_reduces_duplicates_before_shuffle(spark):
    df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 0, id) AS change_id"
    )
    deduped_df = deduplicate_locally(df, ["change_id"])
    hot_count, other_count = deduped_df.selectExpr(
        "count_if(change_id = 0)", "count_if(change_id > 0)"
    ).first()
    assert 1 <= hot_count < 20 and other_count == 60_000


def test_stream_fails_to_resume_table_without_checkpoint(spark, tmp_path, out_dir):
    Store(spark, out_dir).publish(
        {"booking_state": Stored([], {"n": "int"}, batches=1)}
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        jobs.stream_booking_state(spark, write_source(tmp_path), out_dir)


def test_stream_uses_session_config_without_modifying_it(spark, tmp_path, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 11)
    conf_before = session.conf.getAll
    jobs.stream_booking_state(session, write_source(tmp_path), out_dir)
    assert session.conf.getAll == conf_before
    partition_dirs = Path(out_dir).glob("_checkpoints/*/state/0/[0-9]*")
    assert sorted(int(path.name) for path in partition_dirs) == list(range(11))


def test_streams_share_output_dir_and_detect_rollback(spark, tmp_path, out_dir):
    source = write_source(tmp_path, rental_changes=[change(1, "insert", 7)])
    assert jobs.stream_booking_state(spark, source, out_dir).count() == 1
    assert jobs.stream_channel_revenue(spark, source, out_dir).count() == 1

    Store(spark, out_dir).restore(1)
    write_table(tmp_path, "rental_changes", [change(2, "insert", 8)])
    with pytest.raises(StreamingQueryException, match="rolled back"):
        jobs.stream_channel_revenue(spark, source, out_dir)


def test_stream_with_trigger_runs_until_stopped(spark, tmp_path, out_dir):
    session = spark.newSession()
    store = Store(spark, out_dir)
    source = write_source(tmp_path, rental_changes=[change(1, "insert", 7)])

    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while store.version().number < version:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_booking_state, session, source, out_dir, "1 second"
        )
        try:
            wait_for_version(1)
            write_table(
                tmp_path,
                "rental_changes",
                [change(2, "update", 7, 1, status="no_show")],
            )
            wait_for_version(2)
        finally:
            for query in session.streams.active:
                query.stop()
    assert rows(future.result(), "status", "changes") == [("no_show", 2)]


def test_late_insert_merges_two_sessions(spark, tmp_path, out_dir):
    inserts = [
        change(n, "insert", n, minutes) for n, minutes in enumerate([0, 60, 90.5])
    ]
    source = write_source(tmp_path, rental_changes=inserts)
    assert jobs.stream_booking_sessions(spark, source, out_dir).count() == 3

    write_table(tmp_path, "rental_changes", [change(9, "insert", 9, minutes=30)])
    sessions_df = jobs.stream_booking_sessions(spark, source, out_dir)
    assert sorted(rows(sessions_df, "session_end", "inserts")) == [
        (NOON + timedelta(minutes=60), 3),
        (NOON + timedelta(minutes=90.5), 1),
    ]


def test_batch_reads_and_rewrites_only_sessions_within_gap(spark, tmp_path, out_dir):
    minutes_per_week = 7 * 24 * 60
    weekly_inserts = [change(n, "insert", n, n * minutes_per_week) for n in range(20)]
    source = write_source(tmp_path, rental_changes=weekly_inserts)
    jobs.stream_booking_sessions(spark, source, out_dir)

    late_inserts = [
        change(100 + n, "insert", 100 + n, n * minutes_per_week - 30) for n in (1, 19)
    ]
    write_table(tmp_path, "rental_changes", late_inserts)
    sessions_df = jobs.stream_booking_sessions(spark, source, out_dir)
    assert_matches_sql(sessions_df.toArrow(), "stream_booking_sessions", source)

    paths = Store(spark, out_dir).version().tables["booking_sessions"].paths
    initial_df, rewritten_df = map(spark.read.parquet, paths)
    assert sorted(rows(rewritten_df, "inserts")) == [(0,), (0,), (2,), (2,)]
    assert initial_df.where(within_session_gap_sql(rewritten_df)).count() == 2


@pytest.mark.parametrize("key", [(), ("key",)])
def test_compaction_limits_directory_count_and_preserves_rows(
    spark, out_dir, monkeypatch, key
):
    monkeypatch.setattr(live_table, "FOLDERS_PER_COMPACTION", 2)
    store = Store(spark, out_dir)
    table = live_table.LiveTable(store, "live", {"key": "int", "batch": "int"}, key)
    expected = []
    for batch_id, keys in enumerate([[0, 0, 1], [2], [], [1, 1], [3], [2, 3], [0]]):
        batch = [(k, batch_id) for k in keys]
        store.publish(
            table.stage(create_small_dataframe(spark, batch, "key int, batch int"))
        )
        expected = [row for row in expected if not (key and row[0] in keys)] + batch
        assert sorted(rows(table.read())) == sorted(expected)
        assert len(store.version().tables["live"].paths) == (batch_id + 1).bit_count()
