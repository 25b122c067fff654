-- Volume, revenue and mean ticket of the relation chosen, by channel.
SELECT
    channel_name,
    count(*) AS bookings,
    sum(total_amount)::DECIMAL(22, 2) AS revenue_gross_eur,
    ((revenue_gross_eur * 1000)::BIGINT // bookings * 0.001)::DECIMAL(12, 2) AS avg_ticket_eur
FROM chosen JOIN dim_channel USING (channel_id)
GROUP BY 1
ORDER BY 3 DESC, 1
