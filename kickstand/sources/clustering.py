"""Partitioning and clustering of bookings, for data skipping by date, branch and customer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from kickstand.functions.dates import key_to_year_month
from kickstand.sources.store import Store
from kickstand.sources.stored import Stored

MONTH_PARTITION_COLUMN = "booking_month"

# A customer's bookings are spread across branches, so sort order alone can't prune by customer.
CUSTOMER_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def get_clustering_columns(store: Store) -> Sequence[str]:
    """Return the clustering columns of the stored ``fact_rental``; empty if it is unclustered."""
    return store.tables()["fact_rental"].order


def stage_bookings(
    store: Store, bookings_df: DataFrame, cluster_by: Sequence[str]
) -> Stored:
    """Stage ``fact_rental``, partitioned by booking month and sorted if ``cluster_by`` is given.

    Using ``rental_id`` as the last range partitioning key keeps task and file sizes balanced, even
    when the data is skewed by month, branch or customer.
    """
    if not cluster_by:
        return store.stage("fact_rental", bookings_df)
    sort_columns = [MONTH_PARTITION_COLUMN, *cluster_by, "rental_id"]
    clustered_df = (
        bookings_df.withColumn(
            MONTH_PARTITION_COLUMN, key_to_year_month("booking_date_key")
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    staged = store.stage(
        "fact_rental", clustered_df, [MONTH_PARTITION_COLUMN], **CUSTOMER_BLOOM_FILTER
    )
    partition_types = {MONTH_PARTITION_COLUMN: staged.types[MONTH_PARTITION_COLUMN]}
    return replace(
        staged.select(bookings_df.columns),
        layout=partition_types,
        order=list(cluster_by),
    )
