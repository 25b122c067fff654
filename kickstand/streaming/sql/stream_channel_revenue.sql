SELECT
    changed_at::DATE AS change_date,
    channel_name,
    count(*) AS inserts,
    sum(ifnull(total_amount, 0))::DECIMAL(22, 2) AS revenue_gross_eur
FROM (SELECT DISTINCT * FROM rental_changes) JOIN dim_channel USING (channel_id)
WHERE op = 'insert'
GROUP BY 1, 2
