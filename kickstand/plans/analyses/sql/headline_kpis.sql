WITH flagged AS (
    SELECT *, greatest(damage_fee, traffic_fines) > 0 AS incident FROM fact_rental
)
SELECT
    count(*) AS bookings,
    count(*) FILTER (status = 'completed') AS completed_bookings,
    count(*) FILTER (status = 'active') AS active_bookings,
    count(*) FILTER (status = 'cancelled') AS cancelled_bookings,
    count(*) FILTER (status = 'no_show') AS no_show_bookings,
    min(booking_date_key) AS first_booking_date_key,
    max(booking_date_key) AS last_booking_date_key,
    ifnull(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue_gross_eur,
    ifnull(sum(total_amount) FILTER (status = 'completed'), 0)::DECIMAL(22, 2)
        AS revenue_completed_eur,
    (count(promo_id) * 100000 // nullif(bookings, 0) * 0.001)::DECIMAL(5, 2) AS promo_pct,
    ((cancelled_bookings + no_show_bookings) * 100000 // nullif(bookings, 0) * 0.001)::DECIMAL(5, 2)
        AS lost_pct,
    (count(*) FILTER (incident) * 100000 // nullif(bookings, 0) * 0.001)::DECIMAL(5, 2)
        AS incident_pct
FROM flagged
