SELECT
    brand,
    category AS motorcycle_category,
    count(*) AS bookings,
    sum(total_amount)::DECIMAL(22, 2) AS revenue_gross_eur
FROM fact_rental JOIN dim_motorcycle USING (motorcycle_id)
WHERE fact_rental.status = 'completed'
GROUP BY 1, 2
ORDER BY 4 DESC, 1, 2
