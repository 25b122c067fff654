WITH assessed AS (SELECT *, 0.21 * (subtotal - discount_amount) AS due FROM fact_rental)
SELECT
    rental_id, subtotal, discount_amount, tax_amount,
    due::DECIMAL(12, 2) AS expected_tax, (tax_amount - due)::DECIMAL(13, 2) AS tax_diff
FROM assessed
ORDER BY abs(tax_amount - due) DESC, 1 LIMIT 10
