WITH {{parsed_deliveries}}, {{line_outcomes}}
SELECT
    delivery_id,
    table_name,
    count(outcome) AS data_lines,
    count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'conflicting') AS conflicting,
    count(*) FILTER (outcome = 'orphaned') AS orphaned,
    count(*) FILTER (outcome = 'loaded') AS loaded
FROM file LEFT JOIN judged USING (delivery_id, table_name)
GROUP BY 1, 2
