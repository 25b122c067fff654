SELECT
    status AS rental_status,
    count(*) AS bookings,
    (bookings * 100000 // (SELECT count(*) FROM fact_rental) * 0.001)::DECIMAL(5, 2) AS pct
FROM fact_rental
GROUP BY 1
ORDER BY 2 DESC, 1
