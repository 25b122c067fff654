-- What approx_distinct_customers estimates.
SELECT
    province_id,
    booking_date_key // 100 AS booking_month,
    count(*) AS bookings,
    count(DISTINCT customer_id) AS customers
FROM fact_rental JOIN dim_branch ON branch_id = branch_pickup_id
GROUP BY CUBE (province_id, booking_month)
HAVING bookings > 0
