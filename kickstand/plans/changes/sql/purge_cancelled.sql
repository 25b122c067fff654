SELECT * FROM fact_rental WHERE status IS DISTINCT FROM 'cancelled'
