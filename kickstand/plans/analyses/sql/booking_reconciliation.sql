WITH test (rental_id, rule, found, due) AS (
    SELECT rental_id, 'tax', tax_amount, round(0.21 * (subtotal - discount_amount), 2)
    FROM fact_rental
    UNION ALL
    SELECT rental_id, 'total', total_amount, subtotal - discount_amount + tax_amount
    FROM fact_rental
    UNION ALL
    SELECT rental_id, 'days', rental_days, return_date - pickup_date
    FROM ({{dated_bookings}})
)
SELECT
    rental_id,
    rule,
    found::DECIMAL(14, 2) AS "stored",
    due::DECIMAL(14, 2) AS expected,
    (found - due)::DECIMAL(14, 2) AS difference
FROM test
WHERE found <> due
