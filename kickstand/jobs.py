"""Registry of all jobs. Each takes a session and a source and returns a DataFrame."""

from kickstand.plans.analyses.audits import (
    booking_reconciliation,
    duplicate_bookings,
    rental_days_between,
    tax_audit,
    warehouse_audit,
)
from kickstand.plans.analyses.customers import (
    above_average_customers,
    customer_identity_groups,
    customer_ticket_delta,
    customer_value_deciles,
    repeat_customer_cohorts,
    signup_cohort_retention,
    top_customers,
)
from kickstand.plans.analyses.estimates import (
    approx_distinct_customers,
    approx_frequent_routes,
    approx_ticket_quantiles,
)
from kickstand.plans.analyses.fleet import (
    above_category_average,
    brand_category_revenue,
    double_booked_motorcycles,
    fleet_utilization,
    most_booked_models,
    motorcycle_idle_and_transfers,
)
from kickstand.plans.analyses.network import (
    branch_exchange_zones,
    branch_flows,
    branch_imbalance,
    branch_peak_demand,
    fleet_drift,
    fleet_rebalancing_plan,
)
from kickstand.plans.analyses.overview import (
    headline_kpis,
    status_distribution,
    table_row_counts,
)
from kickstand.plans.analyses.profile import column_profile
from kickstand.plans.analyses.promotions import promo_impact
from kickstand.plans.analyses.revenue import (
    completed_revenue_by_channel,
    completed_revenue_by_province,
    duration_segments,
    gross_vs_net_revenue,
    month_revenue_rank,
    monthly_running_revenue,
    promo_usage,
    rate_by_duration,
    revenue_by_channel,
    revenue_by_province,
    revenue_rollup,
    weekend_vs_weekday,
)
from kickstand.plans.analyses.risk import (
    deposit_outcomes,
    deposit_shortfall,
    incident_rates,
)
from kickstand.plans.analyses.views import (
    enriched_preview,
    net_revenue_lookup,
    rental_enriched,
    rental_summary,
)
from kickstand.plans.changes.change_log import (
    booking_status_history,
    merge_rental_changes,
    summary_refresh,
)
from kickstand.plans.changes.entries import (
    append_bookings,
    append_promo,
    customer_upsert,
)
from kickstand.plans.changes.layout import booking_drilldown, clustered_write
from kickstand.plans.changes.maintenance import (
    flag_maintenance,
    purge_cancelled,
    what_if_session,
)
from kickstand.plans.loading.checks import (
    check_date_order,
    check_domains,
    check_foreign_keys,
    check_lengths,
    check_not_null,
    check_primary_keys,
    check_ranges,
    check_unique,
)
from kickstand.plans.loading.csv_loads import (
    csv_customer_load,
    csv_rejects,
    csv_typed_load,
    delivery_diff,
)
from kickstand.plans.loading.dates import calendar_dimension, date_key_to_date
from kickstand.plans.loading.entries import apply_defaults, values_load
from kickstand.plans.loading.quarantine import quarantine_load
from kickstand.plans.loading.reload import full_reload
from kickstand.plans.models.forecast import demand_forecast
from kickstand.plans.models.predictors import (
    daily_rate_model,
    incident_risk_model,
    lost_booking_model,
)
from kickstand.plans.models.segments import customer_clusters
from kickstand.plans.reports.catalog import register_views
from kickstand.plans.reports.executive import executive_report
from kickstand.plans.reports.exploration import eda_report_run, province_month_report
from kickstand.plans.reports.export import masked_csv_export
from kickstand.plans.reports.warehouse import warehouse_lifecycle, warehouse_run
from kickstand.streaming.ingest import stream_change_ingest
from kickstand.streaming.monitors import (
    stream_booking_state,
    stream_channel_revenue,
    stream_maintenance_alerts,
)
from kickstand.streaming.patterns import (
    stream_booking_sessions,
    stream_quick_cancellations,
)

__all__ = sorted(name for name, job in vars().items() if callable(job))
