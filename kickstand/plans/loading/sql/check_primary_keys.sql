WITH
    {{parsed_deliveries}},
    checked AS (FROM declared WHERE place = 1),
    tested AS (
        SELECT *, count(value) OVER (PARTITION BY delivery_id, table_name, value) <> 1 AS is_broken
        FROM cell
        WHERE place = 1
    )
{{breach_counts}}
