WITH
    sale AS (SELECT * EXCLUDE (status) FROM fact_rental WHERE status = 'completed'),
    contender (section, label, amount, precedence) AS (
        SELECT 'channel', channel_name, sum(total_amount), 0
        FROM sale JOIN dim_channel USING (channel_id)
        GROUP BY 2
        UNION ALL
        SELECT 'province', province_name, sum(total_amount), 0
        FROM sale
        JOIN dim_branch ON branch_id = branch_pickup_id
        JOIN dim_province USING (province_id)
        GROUP BY 2
        UNION ALL
        SELECT 'month', strftime(date_value, '%Y-%m'), sum(total_amount), 0
        FROM sale JOIN dim_calendar ON date_key = booking_date_key
        GROUP BY 2
        UNION ALL
        SELECT 'customer', first_name || ' ' || last_name, sum(total_amount), customer_id
        FROM sale JOIN dim_customer USING (customer_id)
        GROUP BY 2, 4
        UNION ALL
        SELECT 'model', brand || ' ' || model, count(*), 0
        FROM sale JOIN dim_motorcycle USING (motorcycle_id)
        GROUP BY brand, model
    )
SELECT
    section,
    row_number() OVER (PARTITION BY section ORDER BY amount DESC, precedence, label) AS place,
    label,
    amount::DECIMAL(22, 2) AS amount
FROM contender
QUALIFY place = 1 OR section IN ('channel', 'province')
