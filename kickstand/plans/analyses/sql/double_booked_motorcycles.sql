WITH hire AS (
    SELECT rental_id, motorcycle_id, pickup_date, return_date
    FROM ({{dated_bookings}})
    WHERE status IN ('active', 'completed') AND pickup_date < return_date
)
SELECT this.*, count(*) AS clashes
FROM hire AS this
JOIN hire AS other
    ON other.motorcycle_id = this.motorcycle_id
    AND other.rental_id <> this.rental_id
    AND other.pickup_date < this.return_date
    AND this.pickup_date < other.return_date
GROUP BY ALL
