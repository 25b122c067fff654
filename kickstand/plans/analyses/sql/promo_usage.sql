SELECT
    ifnull(code, 'NO_PROMO') AS promo_code,
    count(*) AS bookings,
    sum(discount_amount)::DECIMAL(22, 2) AS total_discount_given_eur,
    sum(total_amount)::DECIMAL(22, 2) AS revenue_gross_eur
FROM fact_rental LEFT JOIN dim_promo USING (promo_id)
GROUP BY 1
ORDER BY 2 DESC, 1
