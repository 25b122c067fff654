SELECT
    received_at::DATE AS received_date,
    op,
    count(*) FILTER (is_sound) AS accepted,
    count(*) FILTER (NOT is_sound) AS quarantined,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late
FROM ({{judged_changes}})
GROUP BY 1, 2
