-- Completed bookings between known branches.
SELECT branch_pickup_id AS origin, branch_return_id AS target
FROM fact_rental
WHERE status = 'completed'
    AND branch_pickup_id IN (SELECT branch_id FROM dim_branch)
    AND branch_return_id IN (SELECT branch_id FROM dim_branch)
