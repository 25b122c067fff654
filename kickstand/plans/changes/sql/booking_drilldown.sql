WITH
    branches AS (FROM dim_branch),
    provinces AS (FROM dim_province),
    days AS (FROM dim_calendar),
    completed AS (FROM fact_rental WHERE status = 'completed'),
    best_branch AS (
        SELECT branch_pickup_id FROM completed GROUP BY 1 ORDER BY sum(total_amount) DESC, 1 LIMIT 1
    ),
    best_customer AS (
        SELECT customer_id FROM completed GROUP BY 1 ORDER BY sum(total_amount) DESC, 1 LIMIT 1
    )
SELECT 'period' AS scope, NULL::BIGINT AS scope_id, *
FROM (
    WITH bookings AS (FROM fact_rental WHERE booking_date_key BETWEEN 20250604 AND 20250915)
    {{summary_of_bookings}}
)
UNION ALL
SELECT 'branch', (FROM best_branch), *
FROM (
    WITH bookings AS (FROM fact_rental WHERE branch_pickup_id = (FROM best_branch))
    {{summary_of_bookings}}
)
UNION ALL
SELECT 'customer', (FROM best_customer), *
FROM (
    WITH bookings AS (FROM fact_rental WHERE customer_id = (FROM best_customer))
    {{summary_of_bookings}}
)
