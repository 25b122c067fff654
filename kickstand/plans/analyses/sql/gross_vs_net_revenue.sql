SELECT
    rental_id,
    status AS rental_status,
    total_amount AS revenue_gross_eur,
    if(status IN ('cancelled', 'no_show'), 0, subtotal - discount_amount)::DECIMAL(12, 2)
        AS revenue_net_before_tax_eur
FROM fact_rental
