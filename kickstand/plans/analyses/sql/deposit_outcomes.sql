SELECT
    deposit_status,
    count(*) AS bookings,
    sum(damage_fee)::DECIMAL(22, 2) AS damage_eur,
    sum(traffic_fines)::DECIMAL(22, 2) AS fines_eur
FROM fact_rental
GROUP BY 1
ORDER BY 2 DESC, 1
