-- Completed volume and revenue per booking month.
SELECT
    make_date(year(date_value), month(date_value), 1) AS month,
    count(*) AS bookings,
    sum(total_amount)::DECIMAL(22, 2) AS revenue_gross_eur
FROM fact_rental JOIN dim_calendar ON date_key = booking_date_key
WHERE status = 'completed'
GROUP BY 1
