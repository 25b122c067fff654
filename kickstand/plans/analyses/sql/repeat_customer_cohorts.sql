SELECT
    is_tourist,
    count(DISTINCT customer_id) AS customers,
    (count(*) * 1000 // customers * 0.001)::DECIMAL(10, 2) AS avg_bookings_per_customer
FROM fact_rental JOIN dim_customer USING (customer_id)
GROUP BY 1
ORDER BY 1 DESC
