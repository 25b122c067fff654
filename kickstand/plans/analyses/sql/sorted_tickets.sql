-- The amounts whose quantiles approx_ticket_quantiles estimates.
SELECT channel_name, category, list(total_amount ORDER BY total_amount) AS amounts
FROM (FROM fact_rental WHERE status = 'completed')
JOIN dim_channel USING (channel_id)
JOIN dim_motorcycle USING (motorcycle_id)
GROUP BY ALL
