-- Every cell of the warehouse with its row's number, its declaration and its value as a literal.
SELECT
    * REPLACE (
        CASE
            WHEN column_name IN ('is_weekend', 'has_gps', 'is_tourist')
                THEN upper(value[1]) || value[2:]
            WHEN column_name = 'created_at' THEN value[:19]
            ELSE value
        END AS value
    ),
    value AS exact_value
FROM (
    SELECT 'dim_province' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM dim_province)
    {{as_numbered_cells}}
    UNION ALL
    SELECT 'dim_calendar' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM dim_calendar)
    {{as_numbered_cells}}
    UNION ALL
    SELECT 'dim_channel' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM dim_channel)
    {{as_numbered_cells}}
    UNION ALL
    SELECT 'dim_payment_method' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM dim_payment_method)
    {{as_numbered_cells}}
    UNION ALL
    SELECT 'dim_promo' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM dim_promo)
    {{as_numbered_cells}}
    UNION ALL
    SELECT 'dim_branch' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM dim_branch)
    {{as_numbered_cells}}
    UNION ALL
    SELECT 'dim_motorcycle' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM dim_motorcycle)
    {{as_numbered_cells}}
    UNION ALL
    SELECT 'dim_customer' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM dim_customer)
    {{as_numbered_cells}}
    UNION ALL
    SELECT 'fact_rental' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM fact_rental)
    {{as_numbered_cells}}
)
JOIN ({{declared_columns}}) USING (table_name, column_name)
