SELECT
    booking_date_key // 100 AS booking_month,
    branch_pickup_id,
    count(*) AS bookings,
    count(DISTINCT customer_id) AS customers,
    sum(total_amount)::DECIMAL(22, 2) AS revenue_gross_eur,
    min(booking_date_key) AS first_date_key,
    max(booking_date_key) AS last_date_key
FROM fact_rental
GROUP BY 1, 2
