SELECT
    motorcycle_id, brand, model, category, status AS motorcycle_status,
    (SELECT count(*) FROM fact_rental WHERE motorcycle_id = fleet.motorcycle_id) AS bookings
FROM dim_motorcycle AS fleet
ORDER BY 6, 1
