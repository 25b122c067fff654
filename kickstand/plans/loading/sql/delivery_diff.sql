WITH
    {{parsed_deliveries}},
    newer AS (
        SELECT delivery_id, table_name, v[1] AS key_value, list_sort(list(DISTINCT v)) AS new_rows
        FROM delivered
        WHERE key_value IS NOT NULL
        GROUP BY 1, 2, 3
    ),
    older AS (
        SELECT
            (SELECT min(delivery_id) FROM file WHERE delivery_id > newer.delivery_id)
                AS delivery_id,
            table_name,
            key_value,
            new_rows AS old_rows
        FROM newer
    )
SELECT
    delivery_id,
    table_name,
    count(new_rows) FILTER (old_rows IS NULL) AS keys_added,
    count(old_rows) FILTER (new_rows IS NULL) AS keys_removed,
    count(*) FILTER (to_json(old_rows) <> to_json(new_rows)) AS keys_changed,
    count(*) FILTER (to_json(old_rows) = to_json(new_rows)) AS keys_unchanged
FROM file
LEFT JOIN (FROM newer FULL JOIN older USING (delivery_id, table_name, key_value))
    USING (delivery_id, table_name)
GROUP BY 1, 2
