SELECT
    rental_id,
    customer_id,
    date_value AS booking_date,
    total_amount,
    lag(total_amount) OVER history AS prev_total_amount,
    (total_amount - prev_total_amount)::DECIMAL(12, 2) AS delta_vs_prev
FROM fact_rental JOIN dim_calendar ON date_key = booking_date_key
WHERE status = 'completed'
WINDOW history AS (PARTITION BY customer_id ORDER BY date_value, rental_id)
ORDER BY 2, 3, 1
