"""Tests for versioned output directories and the session's checkpoint directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kickstand import Store, open_tables
from kickstand.session import run_concurrently, get_checkpoint_dir
from kickstand.sources.files import FileSystem
from tests.building import write_source


def test_staged_tables_are_not_visible_until_published(spark, out_dir):
    store = Store(spark, out_dir)
    store.save("a", spark.range(1))
    staged = {
        "a": store.stage("a", spark.range(2)),
        "b": store.stage("b", spark.range(3)),
    }
    before = open_tables(spark, out_dir)
    store.publish(staged)
    after = open_tables(spark, out_dir)
    assert before["a"].count() == 1 and "b" not in before
    assert (after["a"].count(), after["b"].count()) == (2, 3)


def test_publish_keeps_existing_unversioned_tables_readable(spark, tmp_path):
    source = write_source(tmp_path)
    Store(spark, source).save("a", spark.range(1))
    tables = open_tables(spark, source)
    assert (tables["a"].count(), tables["fact_rental"].count()) == (1, 2)


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    store = Store(spark, out_dir)
    store.save("a", spark.range(5))
    with pytest.raises(PySparkException, match="disk on fire"):
        store.save(
            "a", spark.range(100).where("assert_true(id < 90, 'disk on fire') IS NULL")
        )
    assert store.read("a").count() == 5


def test_any_version_can_be_read_and_restored(spark, out_dir):
    store = Store(spark, out_dir)
    store.save("a", spark.range(1))
    store.save("a", spark.range(2))
    store.save("b", spark.range(3))
    restored = store.restore(1)
    assert (restored.number, list(restored.tables)) == (4, ["a"])
    assert (store.read("a").count(), store.read("a", version=2).count()) == (1, 2)


def test_staged_partitions_are_readable_as_separate_tables(spark, out_dir):
    parts = Store(spark, out_dir).stage_parts("a", spark.range(5), F.col("id") % 2)
    assert [parts[value].read(spark).count() for value in "012"] == [3, 2, 0]
    assert (
        parts["2"].read(spark).dtypes
        == parts["0"].read(spark).dtypes
        == [("id", "bigint")]
    )


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    fs.create_text(f"{fs.root}/note", "première")
    with pytest.raises(FileExistsError):
        fs.create_text(f"{fs.root}/note", "second")
    assert fs.read_text(f"{fs.root}/note") == "première"


def test_store_root_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_root = Store(spark).root
    second_root = Store(spark).root
    assert (
        first_root != second_root
        and spark.conf.get("spark.checkpoint.dir") in first_root
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert list(run_concurrently(spark, lambda n: 6 // n, [3, 1]).items()) == [
        (3, 2),
        (1, 6),
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 6 // n, [3, 0])
