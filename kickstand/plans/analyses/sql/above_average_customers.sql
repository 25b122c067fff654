SELECT customer_id, first_name, last_name, total_spent_eur
FROM ({{customer_spend}}) JOIN dim_customer USING (customer_id)
QUALIFY total_spent_eur * count(*) OVER () > sum(total_spent_eur) OVER ()
ORDER BY 4 DESC, 1
