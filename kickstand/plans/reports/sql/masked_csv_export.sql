WITH
    cell AS (
        SELECT *, any_value(if(place = 1, value, NULL)) OVER whole_row AS id
        FROM ({{spelled_cells}})
        WINDOW whole_row AS (PARTITION BY table_name, row_no)
    ),
    field AS (
        SELECT
            *,
            CASE table_name || '.' || column_name
                WHEN 'dim_customer.first_name' THEN 'Name' || id
                WHEN 'dim_customer.last_name' THEN 'Surname' || id
                WHEN 'dim_customer.email' THEN 'customer' || id || '@example.com'
                WHEN 'dim_customer.phone'
                    THEN if(value IS NULL, '', '+34 ' || (610000000 + id::HUGEINT))
                ELSE regexp_replace(ifnull(value, ''), '[\r\n]', ' ', 'g')
            END AS text,
            if(regexp_matches(text, '[,"]'), '"' || replace(text, '"', '""') || '"', text) AS quoted
        FROM cell
    )
SELECT table_name, id::BIGINT AS row_key, string_agg(quoted, ',' ORDER BY place) AS line_text
FROM field
GROUP BY table_name, row_no, id
