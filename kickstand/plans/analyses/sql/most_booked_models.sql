SELECT brand, model AS motorcycle_model, count(*) AS bookings
FROM fact_rental JOIN dim_motorcycle USING (motorcycle_id)
WHERE fact_rental.status = 'completed'
GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2 LIMIT 1
