SELECT
    province_name AS pickup_province,
    channel_name,
    count_if(greatest(damage_fee, traffic_fines) > 0)::BIGINT AS incident_bookings,
    count(*) AS bookings,
    (incident_bookings * 100000 // bookings * 0.001)::DECIMAL(5, 2) AS incident_rate_pct
FROM fact_rental
JOIN dim_branch ON branch_id = branch_pickup_id
JOIN dim_province USING (province_id)
JOIN dim_channel USING (channel_id)
GROUP BY 1, 2
ORDER BY 5 DESC, 4 DESC, 1, 2
