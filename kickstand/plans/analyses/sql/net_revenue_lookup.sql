SELECT rental_id, ifnull(subtotal - discount_amount, 0)::DECIMAL(12, 2) AS net_revenue
FROM (SELECT DISTINCT rental_id FROM rental_changes)
LEFT JOIN (FROM fact_rental WHERE status NOT IN ('cancelled', 'no_show')) USING (rental_id)
