-- The counts that approx_frequent_routes avoids keeping.
SELECT branch_pickup_id, branch_return_id, count(*) AS bookings FROM fact_rental GROUP BY ALL
