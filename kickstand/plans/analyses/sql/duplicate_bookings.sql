SELECT
    rental_id,
    min(rental_id) OVER copies AS original_rental_id,
    count(*) OVER copies AS group_size,
    customer_id,
    total_amount
FROM fact_rental
WINDOW copies AS (
    PARTITION BY
        customer_id, motorcycle_id, booking_date_key, pickup_date_key, return_date_key, total_amount
)
QUALIFY rental_id > original_rental_id
