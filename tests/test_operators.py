"""Test reusable operators against brute-force references on skewed inputs."""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import datetime
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstand import open_tables
from kickstand.operators import edits, ordered
from kickstand.operators.audit import RuleViolation
from kickstand.operators.components import connected_components
from kickstand.operators.frames import create_small_dataframe
from kickstand.operators.groups import (
    row_digest,
    get_latest_records,
    find_duplicates_by_key,
)
from kickstand.operators.walks import random_walk
from kickstand.schema import PROMO, RENTAL
from kickstand.sources.rows import from_rows
from tests.building import write_source
from tests.comparing import rows


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session with AQE coalescing disabled, so small shuffles keep many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


@pytest.fixture(scope="module")
def skewed() -> list[tuple[int, int, int]]:
    """Return (key, id, value) rows, about half of which have the hot key 5."""
    rng = Random(0)
    return [
        (rng.choice([5, rng.randrange(300)]), n, rng.randint(-99, 99))
        for n in range(1200)
    ]


def test_scan_matches_sequential_computation_per_key(spread, skewed):
    df = create_small_dataframe(spread, skewed, "key int, id int, value int")
    scanned = ordered.range_partition(df, ["key"], ["id"]).scan(
        number=ordered.row_number(),
        total=ordered.running_sum("value"),
        high=ordered.preceding_max("value"),
        low=ordered.running_min("value"),
        before=ordered.lag_value("value"),
        after=ordered.lead_value("value"),
    )
    expected = []
    for _, group in itertools.groupby(sorted(skewed), key=lambda row: row[0]):
        _, ids, values = zip(*group)
        padded = [None, *values, None]
        for n, row_id in enumerate(ids, 1):
            prev_max = max(values[: n - 1], default=None)
            neighbours = padded[n - 1], padded[n + 1]
            expected.append(
                (row_id, n, sum(values[:n]), prev_max, min(values[:n]), *neighbours)
            )
    assert (
        rows(scanned.rows, "id", "number", "total", "high", "low", "before", "after")
        == expected
    )


def test_range_partition_splits_hot_key_evenly(spread, skewed):
    df = create_small_dataframe(spread, skewed, "key int, id int, value int")
    sizes = Counter(
        rows(ordered.range_partition(df, ["key"], ["id"]).marked, ordered.PARTITION_COL)
    )
    assert max(sizes.values()) < len(skewed) / 8


def test_find_duplicates_by_key_returns_all_group_members(spread, skewed):
    df = create_small_dataframe(spread, skewed, "key int, id int, value int")
    sizes = Counter(key for key, _, _ in skewed)
    first_ids = {key: n for key, n, _ in reversed(skewed)}
    actual = rows(
        find_duplicates_by_key(df, ["key"], "id"), "id", "first_id", "group_size"
    )
    assert sorted(actual) == [
        (n, first_ids[k], sizes[k]) for k, n, _ in skewed if sizes[k] > 1
    ]


def test_get_latest_records_keeps_last_row_per_key(spread, skewed):
    df = create_small_dataframe(spread, skewed, "key int, id int, value int")
    expected = {row[0]: row for row in sorted(skewed, key=lambda row: (row[2], row[1]))}
    assert sorted(rows(get_latest_records(df, "key", ["value", "id"]))) == sorted(
        expected.values()
    )


def test_row_digest_distinguishes_rows_with_same_concatenation(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,", "b"),
        ("a", ",b"),
    ]
    df = create_small_dataframe(spark, pairs * 2, "x string, y string")
    assert df.select(row_digest(["x", "y"])).distinct().count() == len(pairs)


GRAPHS = {
    "no links": [],
    "chain in id order": [(n, n + 1) for n in range(299)],
    "hub with loops": [(150, n) for n in range(0, 300, 2)] * 2,
    "random": [tuple(Random(n).sample(range(300), 2)) for n in range(170)],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_merge_across_tasks(spark, links):
    groups = {node: {node} for node in range(300)}
    for a, b in links:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    df = connected_components(
        spark.range(300),
        create_small_dataframe(spark, links, "a bigint, b bigint"),
        links_per_task=12,
    )
    assert sorted(rows(df)) == [
        (node, min(group), len(group)) for node, group in groups.items()
    ]


def test_random_walk_matches_matrix_power_when_hub_is_split(spark):
    weights = np.random.default_rng(0).poisson(0.1, (30, 30))
    weights[0], weights[25:] = 3, 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    edges = create_small_dataframe(spark, edges, "a bigint, b bigint, weight bigint")
    actual = sorted(
        rows(random_walk(spark.range(30), edges, steps=7, links_per_lane=4))
    )

    initial = weights.sum(axis=1) / weights.sum()
    weights += np.diag(initial == 0)
    final = initial @ np.linalg.matrix_power(
        weights / weights.sum(axis=1, keepdims=True), 7
    )
    np.testing.assert_allclose(
        actual, np.column_stack([range(30), initial, final]), atol=1e-14
    )


def test_delete_keeps_rows_whose_condition_is_null(spark):
    df = create_small_dataframe(spark, [(1,), (2,), (None,)], "n int")
    assert rows(edits.delete_where(df, F.col("n") == 1)) == [(2,), (None,)]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    now = datetime(2026, 3, 1, 8)
    typed_df = from_rows(spark, RENTAL, ["tax_amount", "rental_id"], [(None, 7)], now)
    assert typed_df.dtypes == list(RENTAL.types.items())
    columns = [
        "rental_id",
        "tax_amount",
        "damage_fee",
        "deposit_status",
        "status",
        "created_at",
    ]
    assert rows(typed_df, *columns) == [(7, None, 0, "held", None, now)]


def test_insert_is_atomic(spark, tmp_path):
    tables = open_tables(spark, write_source(tmp_path))
    columns = ["promo_id", "code", "discount_type", "discount_value"]
    valid_row = (3, "NEW", "fixed", Decimal(1))
    invalid_row = (4, "CODE1", "fixed", Decimal(0))

    updated_tables = edits.insert(
        tables, PROMO, from_rows(spark, PROMO, columns, [valid_row])
    )
    assert (updated_tables["dim_promo"].count(), tables["dim_promo"].count()) == (3, 2)
    with pytest.raises(RuleViolation, match="(?s)range:discount_value.*unique:code"):
        edits.insert(
            tables, PROMO, from_rows(spark, PROMO, columns, [valid_row, invalid_row])
        )
