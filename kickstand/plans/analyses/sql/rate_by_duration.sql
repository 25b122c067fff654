SELECT
    CASE WHEN rental_days <= 2 THEN 'Corta' WHEN rental_days <= 7 THEN 'Media' ELSE 'Larga' END
        AS duration_segment,
    ((sum(daily_rate) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS avg_daily_rate,
    ((sum(total_amount) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS avg_total
FROM fact_rental
WHERE status = 'completed'
GROUP BY 1
ORDER BY 2 DESC, 1
