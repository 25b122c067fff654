SELECT delivery_id, rental_id, rule, booking_date_key, pickup_date_key, return_date_key
FROM (
    SELECT
        *,
        unnest([
            if(booking_date_key > pickup_date_key, 'booking_after_pickup', NULL),
            if(pickup_date_key > return_date_key, 'pickup_after_return', NULL)
        ]) AS rule
    FROM ({{csv_typed_load}})
)
WHERE rule IS NOT NULL
