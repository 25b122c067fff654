SELECT
    category AS motorcycle_category,
    channel_name,
    count(*) AS incidents,
    sum(cost)::DECIMAL(22, 2) AS cost_eur,
    count(*) FILTER (cost > deposit_amount) AS uncovered,
    sum(greatest(cost - deposit_amount, 0))::DECIMAL(22, 2) AS shortfall_eur,
    list(cost ORDER BY cost)[(incidents * 95 + 99) // 100] AS cost_p95_eur
FROM (SELECT *, damage_fee + traffic_fines AS cost FROM fact_rental)
JOIN dim_motorcycle USING (motorcycle_id)
JOIN dim_channel USING (channel_id)
WHERE greatest(damage_fee, traffic_fines) > 0
GROUP BY 1, 2
