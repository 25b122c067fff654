SELECT
    customer_id,
    total_spent_eur,
    row_number() OVER by_spend AS rn_spend,
    (1 + 10 * (rn_spend - 1) // count(*) OVER ())::INTEGER AS decile,
    (sum(total_spent_eur) OVER by_spend)::DECIMAL(22, 2) AS cumulative_spent_eur
FROM ({{customer_spend}})
WINDOW by_spend AS (ORDER BY total_spent_eur DESC, customer_id)
