WITH involved AS (
    SELECT motorcycle_id FROM fact_rental WHERE greatest(damage_fee, traffic_fines) > 0
)
SELECT * REPLACE (if(motorcycle_id IN (FROM involved), 'maintenance', status) AS status)
FROM dim_motorcycle
