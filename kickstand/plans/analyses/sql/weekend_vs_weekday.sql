SELECT
    if(dayname(date_value) IN ('Saturday', 'Sunday'), 'Weekend', 'Weekday') AS day_type,
    count(*) AS bookings,
    ((sum(total_amount) * 1000)::BIGINT // bookings * 0.001)::DECIMAL(12, 2) AS avg_ticket_eur
FROM fact_rental JOIN dim_calendar ON date_key = booking_date_key
GROUP BY 1
ORDER BY 2 DESC, 1
