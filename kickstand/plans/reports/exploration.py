"""The exploratory report: 24 analyses, ending with the province-by-month summary."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.arithmetic import MONEY_TOTAL_TYPE
from kickstand.operators.frames import create_small_dataframe, union_all
from kickstand.operators.totals import sharing_totals
from kickstand.plans.analyses import (
    audits,
    customers,
    fleet,
    network,
    overview,
    revenue,
    risk,
    views,
)
from kickstand.session import run_concurrently
from kickstand.sources.store import Store
from kickstand.sources.stored import Stored
from kickstand.sources.tables import Source, Tables, open_tables

FINAL_REPORT = "province_month_report"


def numbered_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the summary view in report order, with a ``line_no`` row number."""
    # An unpartitioned window is safe: the input has only one row per province and month.
    window = Window.orderBy(
        "booking_month", "pickup_autonomous_community", "pickup_province"
    )
    line_no = F.row_number().over(window).cast("bigint").alias("line_no")
    return views.rental_summary(spark, source).select(line_no, "*").orderBy("line_no")


# Analysis functions keyed by output name, in report order.
ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        overview.table_row_counts,
        views.enriched_preview,
        overview.status_distribution,
        revenue.revenue_by_channel,
        revenue.revenue_by_province,
        revenue.promo_usage,
        revenue.duration_segments,
        customers.top_customers,
        customers.above_average_customers,
        revenue.monthly_running_revenue,
        revenue.month_revenue_rank,
        revenue.weekend_vs_weekday,
        risk.incident_rates,
        revenue.gross_vs_net_revenue,
        audits.tax_audit,
        fleet.fleet_utilization,
        customers.repeat_customer_cohorts,
        customers.customer_ticket_delta,
        network.branch_flows,
        revenue.rate_by_duration,
        fleet.brand_category_revenue,
        fleet.above_category_average,
        risk.deposit_outcomes,
    )
} | {FINAL_REPORT: numbered_summary}

# These read the fact table directly, so they don't need to wait for the shared aggregates.
_ANALYSES_WITHOUT_TOTALS = (
    "customer_ticket_delta",
    "enriched_preview",
    FINAL_REPORT,
    "gross_vs_net_revenue",
    "table_row_counts",
    "tax_audit",
)


def province_month_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the final report: volume, losses, revenue and incidents by month and province."""
    report_df = numbered_summary(spark, source)
    return Store(spark, out_dir).save(FINAL_REPORT, report_df).orderBy("line_no")


def write_analyses(tables: Tables, store: Store) -> dict[str, Stored]:
    """Run all analyses concurrently, stage each in its own directory, and publish them together.

    Analyses that use booking aggregates share two scans of the fact table.
    """
    spark = store.spark

    def stage_analyses(names: Iterable[str], source: Tables) -> dict[str, Stored]:
        return run_concurrently(
            spark, lambda n: store.stage(n, ANALYSES[n](spark, source)), names
        )

    def stage_group(uses_totals: bool) -> dict[str, Stored]:
        if not uses_totals:
            return stage_analyses(_ANALYSES_WITHOUT_TOTALS, tables)
        with sharing_totals(spark, tables) as shared_tables:
            return stage_analyses(
                [name for name in ANALYSES if name not in _ANALYSES_WITHOUT_TOTALS],
                shared_tables,
            )

    staged = ChainMap(*run_concurrently(spark, stage_group, [True, False]).values())
    results = {name: staged[name] for name in ANALYSES}
    store.publish(results)
    return results


def eda_report_run(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the 24 exploratory analyses and return a manifest of the output's control totals."""
    results = write_analyses(open_tables(spark, source), Store(spark, out_dir))

    def select_control_columns(report_no: int, result: Stored) -> DataFrame:
        def column_or_null(name: str) -> str:
            return f"{name if name in result.types else 'NULL'} AS {name}"

        return result.read(spark).selectExpr(
            f"{report_no} AS report_no",
            column_or_null("bookings"),
            column_or_null("revenue_gross_eur"),
        )

    totals_df = (
        union_all(
            select_control_columns(*indexed_result)
            for indexed_result in enumerate(results.values())
        )
        .groupBy("report_no")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("bookings").alias("bookings_total"),
            F.sum("revenue_gross_eur")
            .cast(MONEY_TOTAL_TYPE)
            .alias("revenue_total_eur"),
        )
    )
    reports_df = create_small_dataframe(
        spark, list(enumerate(results)), "report_no int, report_name string"
    )
    return (
        reports_df.join(totals_df, "report_no", "left")
        .fillna(0, ["row_count"])
        .orderBy("report_no")
    )
