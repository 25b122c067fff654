-- Common table expressions that follow parsed_deliveries and give every data line its outcome.
first_copy AS (
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY delivery_id, table_name, v ORDER BY line_id) = 1
),
uncontested AS MATERIALIZED (
    SELECT line_id, delivery_id, table_name, v[1] AS key_value
    FROM first_copy
    WHERE is_valid
    QUALIFY count(*) OVER (PARTITION BY delivery_id, table_name, v[1]) = 1
        AND count(*) OVER (PARTITION BY delivery_id, table_name, unique_value) = 1
),
pointer AS (
    SELECT line_id, delivery_id, parent AS table_name, value AS key_value
    FROM cell
    WHERE parent IS NOT NULL AND value IS NOT NULL
),
-- No chain of foreign keys is longer than two.
anchored_once AS (
    FROM uncontested
    ANTI JOIN (FROM pointer ANTI JOIN uncontested USING (delivery_id, table_name, key_value))
        USING (line_id)
),
anchored AS (
    FROM anchored_once
    ANTI JOIN (FROM pointer ANTI JOIN anchored_once USING (delivery_id, table_name, key_value))
        USING (line_id)
),
judged AS MATERIALIZED (
    SELECT
        delivery_id,
        table_name,
        CASE
            WHEN reason IS NOT NULL THEN 'unreadable'
            WHEN line_id NOT IN (SELECT line_id FROM first_copy) THEN 'repeated'
            WHEN line_id IN (SELECT line_id FROM first_copy WHERE NOT is_valid) THEN 'invalid'
            WHEN line_id NOT IN (SELECT line_id FROM uncontested) THEN 'conflicting'
            WHEN line_id NOT IN (SELECT line_id FROM anchored) THEN 'orphaned'
            ELSE 'loaded'
        END AS outcome
    FROM data_line
),
faultless AS (
    SELECT delivery_id FROM file EXCEPT SELECT delivery_id FROM judged WHERE outcome <> 'loaded'
)
