-- Volume, revenue and mean duration of the relation chosen, by pickup province.
SELECT
    autonomous_community AS pickup_autonomous_community,
    province_name AS pickup_province,
    count(*) AS bookings,
    sum(total_amount)::DECIMAL(22, 2) AS revenue_gross_eur,
    (sum(rental_days)::BIGINT * 1000 // bookings * 0.001)::DECIMAL(10, 2) AS avg_days
FROM chosen JOIN dim_branch ON branch_id = branch_pickup_id JOIN dim_province USING (province_id)
GROUP BY 1, 2
ORDER BY 4 DESC, 2
