WITH
    result AS (
        SELECT 0 AS report_no, * FROM ({{table_row_counts}})
        UNION ALL BY NAME SELECT 1 AS report_no, * FROM ({{enriched_preview}})
        UNION ALL BY NAME SELECT 2 AS report_no, * FROM ({{status_distribution}})
        UNION ALL BY NAME SELECT 3 AS report_no, * FROM ({{revenue_by_channel}})
        UNION ALL BY NAME SELECT 4 AS report_no, * FROM ({{revenue_by_province}})
        UNION ALL BY NAME SELECT 5 AS report_no, * FROM ({{promo_usage}})
        UNION ALL BY NAME SELECT 6 AS report_no, * FROM ({{duration_segments}})
        UNION ALL BY NAME SELECT 7 AS report_no, * FROM ({{top_customers}})
        UNION ALL BY NAME SELECT 8 AS report_no, * FROM ({{above_average_customers}})
        UNION ALL BY NAME SELECT 9 AS report_no, * FROM ({{monthly_running_revenue}})
        UNION ALL BY NAME SELECT 10 AS report_no, * FROM ({{month_revenue_rank}})
        UNION ALL BY NAME SELECT 11 AS report_no, * FROM ({{weekend_vs_weekday}})
        UNION ALL BY NAME SELECT 12 AS report_no, * FROM ({{incident_rates}})
        UNION ALL BY NAME SELECT 13 AS report_no, * FROM ({{gross_vs_net_revenue}})
        UNION ALL BY NAME SELECT 14 AS report_no, * FROM ({{tax_audit}})
        UNION ALL BY NAME SELECT 15 AS report_no, * FROM ({{fleet_utilization}})
        UNION ALL BY NAME SELECT 16 AS report_no, * FROM ({{repeat_customer_cohorts}})
        UNION ALL BY NAME SELECT 17 AS report_no, * FROM ({{customer_ticket_delta}})
        UNION ALL BY NAME SELECT 18 AS report_no, * FROM ({{branch_flows}})
        UNION ALL BY NAME SELECT 19 AS report_no, * FROM ({{rate_by_duration}})
        UNION ALL BY NAME SELECT 20 AS report_no, * FROM ({{brand_category_revenue}})
        UNION ALL BY NAME SELECT 21 AS report_no, * FROM ({{above_category_average}})
        UNION ALL BY NAME SELECT 22 AS report_no, * FROM ({{deposit_outcomes}})
        UNION ALL BY NAME SELECT 23 AS report_no, * FROM ({{province_month_report}})
    ),
    contents AS (
        SELECT
            unnest(range(24))::INTEGER AS report_no,
            unnest([
                'table_row_counts', 'enriched_preview', 'status_distribution', 'revenue_by_channel',
                'revenue_by_province', 'promo_usage', 'duration_segments', 'top_customers',
                'above_average_customers', 'monthly_running_revenue', 'month_revenue_rank',
                'weekend_vs_weekday', 'incident_rates', 'gross_vs_net_revenue', 'tax_audit',
                'fleet_utilization', 'repeat_customer_cohorts', 'customer_ticket_delta',
                'branch_flows', 'rate_by_duration', 'brand_category_revenue',
                'above_category_average', 'deposit_outcomes', 'province_month_report'
            ]) AS report_name
    )
SELECT
    contents.*,
    count(result.report_no) AS row_count,
    sum(bookings)::BIGINT AS bookings_total,
    sum(revenue_gross_eur)::DECIMAL(22, 2) AS revenue_total_eur
FROM contents LEFT JOIN result ON result.report_no = contents.report_no
GROUP BY ALL
ORDER BY 1
