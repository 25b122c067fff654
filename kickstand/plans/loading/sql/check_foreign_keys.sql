WITH
    {{parsed_deliveries}},
    checked AS (FROM declared WHERE parent IS NOT NULL),
    present AS (
        SELECT DISTINCT delivery_id, table_name AS parent, value, true AS found
        FROM cell
        WHERE place = 1
    ),
    tested AS (
        SELECT *, value IS NOT NULL AND found IS NULL AS is_broken
        FROM cell LEFT JOIN present USING (delivery_id, parent, value)
    )
{{breach_counts}}
