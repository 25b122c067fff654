"""Additive booking aggregates shared by the analyses in a report.

An analysis calls ``aggregate_bookings`` with the grouping keys it needs. On its own, that
aggregates the fact table directly. A report first materialises pre-aggregates at a few grains
with ``sharing_totals``, and the same call then rolls those up instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.arithmetic import MONEY_TOTAL_TYPE, safe_divide
from kickstand.functions.measures import duration_band, has_incident
from kickstand.session import run_concurrently
from kickstand.sources.files import scratch_copy
from kickstand.sources.tables import Tables

# Maps each monetary measure (in euros) to the fact column it sums.
AMOUNT_COLUMNS = {
    "revenue": "total_amount",
    "discounts": "discount_amount",
    "daily_rates": "daily_rate",
    "damages": "damage_fee",
    "fines": "traffic_fines",
}
MEASURES = ("bookings", "days", "incidents", *AMOUNT_COLUMNS)

Grain = tuple[str, ...]


@dataclass(frozen=True)
class _ScanSpec:
    """The grains and measures to aggregate in one scan of the fact table."""

    grains: tuple[Grain, ...]
    measures: tuple[str, ...]


# High-cardinality grains compute only a few measures, to keep the shuffled rows small.
_SCANS = (
    _ScanSpec(
        (
            ("customer_id", "status"),
            ("motorcycle_id", "status"),
            ("branch_pickup_id", "branch_return_id"),
        ),
        ("bookings", "revenue"),
    ),
    _ScanSpec(
        (
            ("status", "channel_id", "promo_id", "duration_band", "deposit_status"),
            ("status", "booking_date_key"),
            ("branch_pickup_id", "channel_id"),
        ),
        MEASURES,
    ),
)


class _PreaggregatedTables(Tables):
    """Tables with materialised fact pre-aggregates. Copies made by ``replace`` omit them."""

    def __init__(
        self, spark: SparkSession, tables: Tables, totals: Mapping[Grain, DataFrame]
    ):
        super().__init__(
            spark, {name: tables.stored(name) or tables[name] for name in tables}
        )
        self.totals = totals


def aggregate_bookings(
    tables: Tables,
    *keys: str,
    measures: Sequence[str] = ("bookings", "revenue"),
    status: str | None = None,
) -> DataFrame:
    """Aggregate ``measures`` by ``keys``, optionally filtering bookings to one ``status``.

    Keys can be any fact table column or ``duration_band``.
    """
    required_cols = {*keys, *measures, *(["status"] if status else [])}
    preaggregates = (
        tables.totals.values() if isinstance(tables, _PreaggregatedTables) else ()
    )
    preagg_df = next(
        (df for df in preaggregates if required_cols <= set(df.columns)), None
    )
    df, agg_func = (
        (_bookings_with_duration_band(tables), _measure_aggregate)
        if preagg_df is None
        else (preagg_df, total)
    )
    df = df.where(F.col("status") == status) if status else df
    return df.groupBy(*keys).agg(*[agg_func(name).alias(name) for name in measures])


def gathered(totals: DataFrame) -> DataFrame:
    """Move aggregates to a single partition, so grouping and sorting need no further shuffle.

    Use only when fixed-size dimensions bound the row count, e.g. per channel, day or province.
    """
    return totals.repartition(1)


def total(measure: str) -> Column:
    """Return the sum of a measure over pre-aggregated rows."""
    return F.sum(measure).cast(
        MONEY_TOTAL_TYPE if measure in AMOUNT_COLUMNS else "bigint"
    )


def avg_per_booking(measure: str, digits: int = 12) -> Column:
    """Return a measure's exact per-booking mean over pre-aggregated rows, to two decimal places."""
    return safe_divide(F.sum(measure), F.sum("bookings"), digits)


def volume_and_revenue() -> list[Column]:
    """Return the ``bookings`` and ``revenue_gross_eur`` sums over pre-aggregated rows."""
    return [
        total("bookings").alias("bookings"),
        total("revenue").alias("revenue_gross_eur"),
    ]


@contextmanager
def sharing_totals(spark: SparkSession, tables: Tables) -> Iterator[Tables]:
    """Yield the tables with pre-aggregates from two fact scans, stored until the context exits."""
    with ExitStack() as stack:

        def materialize_aggregates(scan: _ScanSpec) -> dict[Grain, DataFrame]:
            keys = list(dict.fromkeys(key for grain in scan.grains for key in grain))
            # A grouping id has one bit per key, set if the key is not part of the grain.
            grouping_ids = [
                int("".join(str(int(k not in grain)) for k in keys), 2)
                for grain in scan.grains
            ]
            grouped = _bookings_with_duration_band(tables).groupingSets(
                scan.grains, *keys
            )
            agg_exprs = [_measure_aggregate(name).alias(name) for name in scan.measures]
            agg_df = grouped.agg(F.grouping_id().alias("grain"), *agg_exprs)
            stored_df = stack.enter_context(scratch_copy(spark, agg_df, ["grain"]))
            return {
                grain: stored_df.where(F.col("grain") == grouping_id).select(
                    *grain, *scan.measures
                )
                for grain, grouping_id in zip(scan.grains, grouping_ids)
            }

        large_aggs, small_aggs = run_concurrently(
            spark, materialize_aggregates, _SCANS
        ).values()
        yield _PreaggregatedTables(spark, tables, small_aggs | large_aggs)


def _bookings_with_duration_band(tables: Tables) -> DataFrame:
    return tables["fact_rental"].withColumn("duration_band", duration_band())


def _measure_aggregate(name: str) -> Column:
    """Return the aggregate expression for a measure over booking-level rows."""
    if name == "bookings":
        return F.count("*")
    if name == "incidents":
        return F.count_if(has_incident())
    return F.sum({"days": "rental_days", **AMOUNT_COLUMNS}[name])
