SELECT
    customer_id, first_name, last_name, nationality, is_tourist, total_spent_eur, bookings,
    row_number() OVER (ORDER BY total_spent_eur DESC, customer_id) AS rn_spend
FROM ({{customer_spend}}) JOIN dim_customer USING (customer_id)
QUALIFY rn_spend <= 10
ORDER BY rn_spend
