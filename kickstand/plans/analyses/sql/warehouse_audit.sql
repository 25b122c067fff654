WITH
    declared AS ({{declared_columns}}),
    cell (table_name, column_name, value) AS (
        SELECT 'dim_province', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_province) {{as_cells}}
        UNION ALL
        SELECT 'dim_calendar', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_calendar) {{as_cells}}
        UNION ALL
        SELECT 'dim_channel', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_channel) {{as_cells}}
        UNION ALL
        SELECT 'dim_payment_method', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_payment_method) {{as_cells}}
        UNION ALL
        SELECT 'dim_promo', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_promo) {{as_cells}}
        UNION ALL
        SELECT 'dim_branch', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_branch) {{as_cells}}
        UNION ALL
        SELECT 'dim_motorcycle', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_motorcycle) {{as_cells}}
        UNION ALL
        SELECT 'dim_customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer) {{as_cells}}
        UNION ALL
        SELECT 'fact_rental', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_rental) {{as_cells}}
    ),
    key_value AS (
        SELECT DISTINCT table_name AS parent, value, true AS found
        FROM cell JOIN declared USING (table_name, column_name)
        WHERE place = 1
    ),
    counted AS (
        SELECT
            *,
            true AS is_cell,
            count(value) OVER (PARTITION BY table_name, column_name, value) AS copies
        FROM cell
    ),
    -- For each column, its rules with the number of cells that break them; null if it has none.
    tally AS (
        SELECT
            table_name,
            column_name AS rule,
            count(is_cell) AS rows_checked,
            if(place = 1, count(*) FILTER (copies <> 1), NULL) AS primary_key,
            if(is_unique, count(*) FILTER (copies > 1), NULL) AS "unique",
            if(is_required AND place > 1, count(*) FILTER (copies = 0), NULL) AS not_null,
            if(parent IS NULL, NULL, count(value) - count(found)) AS foreign_key,
            if(has_range, count(*) FILTER (NOT {{range_verdict}}), NULL) AS "range",
            if(has_list, count(*) FILTER (NOT {{domain_verdict}}), NULL) AS "domain",
            if(rule = 'nationality', count(*) FILTER (length(rtrim(value, ' ')) <> 2), NULL)
                AS "length"
        FROM (
            SELECT
                * EXCLUDE (value),
                {{range_verdict}} IS NOT NULL AS has_range,
                {{domain_verdict}} IS NOT NULL AS has_list
            FROM (SELECT *, '1' AS value FROM declared)
        )
        LEFT JOIN counted USING (table_name, column_name)
        LEFT JOIN key_value USING (parent, value)
        GROUP BY table_name, column_name, place, is_unique, is_required, parent, has_range, has_list
    )
SELECT table_name, kind, rule, rows_checked, violations
FROM tally
UNPIVOT (violations FOR kind IN (COLUMNS(* EXCLUDE (table_name, rule, rows_checked))))
UNION ALL
SELECT
    'fact_rental',
    'date_order',
    unnest(['booking_after_pickup', 'pickup_after_return']),
    count(*),
    unnest([
        count(*) FILTER (booking_date_key > pickup_date_key),
        count(*) FILTER (pickup_date_key > return_date_key)
    ])
FROM fact_rental
