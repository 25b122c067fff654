WITH turn AS (
    SELECT
        motorcycle_id,
        rental_id,
        branch_pickup_id <> lag(branch_return_id) OVER in_order AS moved,
        pickup_date - max(return_date) OVER (
            in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gap
    FROM ({{dated_bookings}})
    WHERE status = 'completed' AND pickup_date IS NOT NULL AND return_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY motorcycle_id ORDER BY pickup_date, rental_id)
)
SELECT
    motorcycle_id,
    count(rental_id) AS rentals,
    count(*) FILTER (moved) AS transfers,
    sum(if(gap > 0, gap, 0))::BIGINT AS idle_days,
    max(if(gap < 0, 0, gap))::INTEGER AS longest_idle_days
FROM dim_motorcycle LEFT JOIN turn USING (motorcycle_id)
GROUP BY 1
