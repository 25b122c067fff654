WITH usage AS (
    SELECT
        motorcycle_id, brand, model AS motorcycle_model, category AS motorcycle_category,
        count(*) AS bookings
    FROM fact_rental JOIN dim_motorcycle USING (motorcycle_id)
    WHERE fact_rental.status = 'completed'
    GROUP BY ALL
)
SELECT
    *,
    ((sum(bookings) OVER peers)::BIGINT * 10000000 // count(*) OVER peers * 0.0000001)
        ::DECIMAL(18, 6) AS avg_bookings
FROM usage
WINDOW peers AS (PARTITION BY motorcycle_category)
QUALIFY bookings * count(*) OVER peers > sum(bookings) OVER peers
ORDER BY 4, 5 DESC, 1
