WITH
    sale AS (
        SELECT autonomous_community, province_name, branch_id, year(date_value) AS y, total_amount
        FROM fact_rental
        JOIN dim_branch ON branch_id = branch_pickup_id
        JOIN dim_province USING (province_id)
        JOIN dim_calendar ON date_key = booking_date_key
        WHERE status = 'completed'
    ),
    levelled AS (
        SELECT 'branch' AS level, * FROM sale
        UNION ALL BY NAME
        SELECT 'province' AS level, * EXCLUDE (branch_id) FROM sale
        UNION ALL BY NAME
        SELECT 'community' AS level, autonomous_community, y, total_amount FROM sale
        UNION ALL BY NAME
        SELECT 'total' AS level, y, total_amount FROM sale
    ),
    yearly AS (
        SELECT
            level, autonomous_community, province_name, branch_id, y::INTEGER AS booking_year,
            count(*) AS bookings, sum(total_amount)::DECIMAL(22, 2) AS revenue_gross_eur
        FROM levelled
        GROUP BY ALL
    )
SELECT
    later.*,
    (
        0.001 * (
            ((later.revenue_gross_eur - earlier.revenue_gross_eur) * 10000000)::HUGEINT
            // nullif((earlier.revenue_gross_eur * 100)::BIGINT, 0)
        )::BIGINT
    )::DECIMAL(22, 2) AS growth_pct
FROM yearly AS later
LEFT JOIN yearly AS earlier
    ON earlier.booking_year = later.booking_year - 1
    AND earlier.autonomous_community IS NOT DISTINCT FROM later.autonomous_community
    AND earlier.province_name IS NOT DISTINCT FROM later.province_name
    AND earlier.branch_id IS NOT DISTINCT FROM later.branch_id
