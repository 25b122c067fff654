SELECT
    motorcycle_id,
    plate,
    min(changed_at) AS first_reported_at,
    first(rental_id ORDER BY changed_at, change_id) AS first_rental_id,
    count(DISTINCT rental_id) AS incident_bookings
FROM rental_changes JOIN dim_motorcycle USING (motorcycle_id)
WHERE op IN ('insert', 'update') AND greatest(damage_fee, traffic_fines) > 0
GROUP BY 1, 2
