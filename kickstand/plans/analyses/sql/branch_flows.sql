SELECT
    origin.branch_name AS pickup_branch_name,
    target.branch_name AS return_branch_name,
    count(*) AS bookings
FROM fact_rental
JOIN dim_branch AS origin ON origin.branch_id = branch_pickup_id
JOIN dim_branch AS target ON target.branch_id = branch_return_id
GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2
