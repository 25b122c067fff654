"""Management report: headline KPIs and breakdowns of completed revenue."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.arithmetic import MONEY_TOTAL_TYPE, sum_money
from kickstand.operators import ordered
from kickstand.operators.frames import union_all
from kickstand.plans.analyses import customers, fleet, revenue
from kickstand.plans.analyses.overview import headline_kpis
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, Tables, open_tables

SECTION_TITLES = {
    "channel": "Completed revenue by channel",
    "province": "Completed revenue by province",
    "month": "Best month",
    "customer": "Top customer",
    "model": "Most booked model",
}


def executive_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish revenue by channel and province, and the top month, customer and model.

    Stores the findings as ``executive_findings`` and, with the headline KPIs, as the Markdown
    document ``executive_report``. ``amount`` is a booking count for the model and euros otherwise.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    staged = store.stage("executive_findings", _build_findings(spark, tables))
    findings = staged.read(spark)
    # Safe to collect: one row per channel and per province, plus three more.
    markdown = _render_markdown(
        headline_kpis(spark, tables).first(), findings.collect()
    )
    document = store.stage_document("executive_report", "report.md", markdown)
    store.publish({"executive_findings": staged, "executive_report": document})
    return findings


def _build_findings(spark: SparkSession, tables: Tables) -> DataFrame:
    sort_order = [F.desc("amount"), "label"]

    def select_label_and_amount(
        df: DataFrame, label: Column, amount_col: str
    ) -> DataFrame:
        return df.select(
            label.alias("label"),
            F.col(amount_col).cast(MONEY_TOTAL_TYPE).alias("amount"),
        )

    def rank_by_revenue(df: DataFrame, group_col: str) -> DataFrame:
        totals = df.groupBy(F.col(group_col).alias("label")).agg(
            sum_money("revenue_gross_eur").alias("amount")
        )
        return totals.withColumn(
            "place", F.row_number().over(Window.orderBy(*sort_order))
        )

    def get_top_row(df: DataFrame, label: Column, amount_col: str) -> DataFrame:
        return ordered.top_n(
            select_label_and_amount(df, label, amount_col), 1, sort_order, "place"
        )

    sections = {
        "channel": rank_by_revenue(
            revenue.completed_revenue_by_channel(spark, tables), "channel_name"
        ),
        "province": rank_by_revenue(
            revenue.completed_revenue_by_province(spark, tables), "pickup_province"
        ),
        "month": get_top_row(
            revenue.monthly_revenue(tables),
            F.substring_index(F.col("month").cast("string"), "-", 2),
            "revenue_gross_eur",
        ),
        "customer": get_top_row(
            customers.top_customers(spark, tables, n=1),
            F.concat_ws(" ", "first_name", "last_name"),
            "total_spent_eur",
        ),
        "model": get_top_row(
            fleet.completed_per_model(tables),
            F.concat_ws(" ", "brand", "motorcycle_model"),
            "bookings",
        ),
    }
    return union_all(
        df.selectExpr(
            f"'{section}' AS section", "CAST(place AS bigint)", "label", "amount"
        )
        for section, df in sections.items()
    )


def _render_markdown(kpis: Row, findings: Sequence[Row]) -> str:
    lines = [
        "# Management report",
        "",
        "## Headline figures",
        "",
        f"- Bookings: {kpis.bookings:,} ({kpis.completed_bookings:,} completed,"
        f" {kpis.active_bookings:,} active, {kpis.cancelled_bookings:,} cancelled,"
        f" {kpis.no_show_bookings:,} no-show)",
        f"- Booked revenue: €{kpis.revenue_gross_eur:,}",
        f"- Completed revenue: €{kpis.revenue_completed_eur:,}",
    ]
    if kpis.bookings:
        lines += [
            f"- Booked from {kpis.first_booking_date_key} to {kpis.last_booking_date_key}",
            f"- With a promotion: {kpis.promo_pct}%",
            f"- Lost to cancellations and no-shows: {kpis.lost_pct}%",
            f"- With damage or fines: {kpis.incident_pct}%",
        ]
    for section, title in SECTION_TITLES.items():
        rows = sorted(
            (row for row in findings if row.section == section), key=lambda r: r.place
        )
        lines += [
            "",
            f"## {title}",
            "",
            *(list(map(_format_finding, rows)) or ["No completed bookings."]),
        ]
    return "\n".join(lines) + "\n"


def _format_finding(finding: Row) -> str:
    # Labels are free text from the data, so collapse whitespace and escape Markdown characters.
    label = re.sub(r"[\\`*_\[\]<>]", r"\\\g<0>", " ".join(finding.label.split()))
    is_count = finding.section == "model"
    amount = f"{finding.amount:,.0f} bookings" if is_count else f"€{finding.amount:,}"
    return f"{finding.place}. {label}: {amount}"
