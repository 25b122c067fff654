-- Common table expressions over csv_lines: each delivery's files, data lines, cells and rows.
declared AS MATERIALIZED ({{declared_columns}}),
header AS (SELECT table_name, list(column_name ORDER BY place) AS names FROM declared GROUP BY 1),
file AS (
    SELECT delivery_id, unnest((SELECT list(table_name) FROM header)) AS table_name
    FROM (SELECT DISTINCT delivery_id FROM csv_lines)
),
split_line AS MATERIALIZED (
    SELECT
        csv_lines.*,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields,
        CASE
            WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN 'quoting'
            WHEN len(fields) <> len(names) THEN 'field_count'
        END AS misshapen
    FROM csv_lines JOIN header USING (table_name)
    WHERE line_text <> '' AND line_text <> array_to_string(names, ',')
),
field AS MATERIALIZED (
    SELECT *, {{literal_value}} AS value
    FROM (
        SELECT
            line_id, delivery_id, declared.*, fields[place] AS raw,
            nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS literal
        FROM split_line JOIN declared USING (table_name)
        WHERE misshapen IS NULL
    )
),
data_line AS MATERIALIZED (
    SELECT
        line_id, delivery_id, table_name,
        coalesce(misshapen, if(column_name IS NULL, NULL, 'value')) AS reason,
        column_name, line_text
    FROM split_line
    LEFT JOIN (
        SELECT line_id, arg_min(column_name, place) AS column_name
        FROM field
        WHERE literal IS NOT NULL AND value IS NULL
        GROUP BY 1
    ) USING (line_id)
),
cell AS MATERIALIZED (
    FROM field WHERE line_id IN (SELECT line_id FROM data_line WHERE reason IS NULL)
),
delivered AS MATERIALIZED (
    SELECT
        line_id, delivery_id, table_name,
        list(value ORDER BY place) AS v,
        any_value(value) FILTER (is_unique) AS unique_value,
        bool_and({{cell_is_valid}}) AND {{dates_in_order}} AS is_valid
    FROM cell
    GROUP BY 1, 2, 3
)
