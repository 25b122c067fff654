WITH member AS (
    SELECT
        customer_id,
        make_date(year(date_value), month(date_value), 1) AS cohort_month,
        is_tourist,
        count(*) OVER (PARTITION BY cohort_month, is_tourist) AS cohort_size
    FROM dim_customer JOIN dim_calendar ON date_key = created_date_key
)
SELECT
    cohort_month,
    is_tourist,
    date_diff('month', cohort_month, date_value)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    (active_customers * 100000 // cohort_size * 0.001)::DECIMAL(5, 2) AS retention_pct,
    sum(total_amount)::DECIMAL(22, 2) AS revenue_gross_eur
FROM fact_rental JOIN member USING (customer_id) JOIN dim_calendar ON date_key = booking_date_key
WHERE status = 'completed' AND months_since >= 0
GROUP BY 1, 2, 3, 4
