-- Completed spend and bookings per customer id.
SELECT customer_id, sum(total_amount)::DECIMAL(22, 2) AS total_spent_eur, count(*) AS bookings
FROM fact_rental
WHERE status = 'completed'
GROUP BY 1
