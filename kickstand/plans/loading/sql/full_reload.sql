WITH
    {{parsed_deliveries}},
    {{line_outcomes}},
    attempt AS (
        SELECT
            delivery_id,
            table_name,
            count(outcome) AS rows_offered,
            delivery_id IN (FROM faultless) AS accepted
        FROM file LEFT JOIN judged USING (delivery_id, table_name)
        GROUP BY 1, 2
    )
SELECT
    *,
    ifnull(last_value(if(accepted, rows_offered, NULL) IGNORE NULLS) OVER so_far, 0) AS rows_stored
FROM attempt
WINDOW so_far AS (PARTITION BY table_name ORDER BY delivery_id)
