"""Spark session setup and helpers for checkpointing, scratch storage and concurrent actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_SETTINGS = {
    # No broadcast hints are used: AQE broadcasts a table if its runtime size allows it, and
    # otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("kickstand").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder, which goes when the program ends.
    On a cluster that folder would exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kickstand-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/kickstand-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_rows``, but write Parquet so the planner has accurate size statistics.

    Spark can then broadcast a small table without first shuffling the other side of the join.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(spark)
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def with_settings(df: DataFrame, settings: Mapping[str, str | int]) -> DataFrame:
    """Rebind ``df`` to a copy of its session with config overrides, isolated from other jobs."""
    spark = df.sparkSession
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value and (
            key in settings or isolated_session.conf.isModifiable(key)
        ):
            isolated_session.conf.set(key, value)
    view_name = f"kickstand_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small tables don't leave the cluster idle.

    The first failure is raised after the actions already running have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        try:
            return {item: future.result() for item, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
