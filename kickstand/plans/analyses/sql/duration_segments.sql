SELECT
    CASE
        WHEN rental_days <= 2 THEN 'Corta (1-2 dias)'
        WHEN rental_days <= 7 THEN 'Media (3-7 dias)'
        ELSE 'Larga (+7 dias)'
    END AS duration_segment,
    count(*) AS bookings,
    ((sum(total_amount) * 1000)::BIGINT // bookings * 0.001)::DECIMAL(12, 2) AS avg_ticket_eur,
    (sum(rental_days)::BIGINT * 1000 // bookings * 0.001)::DECIMAL(10, 2) AS avg_days
FROM fact_rental
GROUP BY 1
ORDER BY 2 DESC, 1
