-- Common table expressions over manual_rows: each entry's cells and typed row, defaults applied.
declared AS ({{declared_columns}}),
given AS (
    SELECT
        entry_id,
        entered_at,
        declared.*,
        [c FOR c IN cells IF c.column_name = declared.column_name] AS named
    FROM manual_rows JOIN declared USING (table_name)
),
cell AS MATERIALIZED (
    SELECT *, {{literal_value}} AS value
    FROM (
        SELECT
            *,
            len(named) = 0 AS omitted,
            CASE
                WHEN kind = 'flag' THEN 'False'
                WHEN kind = 'time' THEN strftime(entered_at, '%Y-%m-%d %H:%M:%S')
                WHEN column_name IN ('daily_rate', 'subtotal', 'total_amount') THEN NULL
                WHEN kind = 'money' THEN '0'
                WHEN column_name = 'timezone' THEN 'Europe/Madrid'
                WHEN column_name = 'deposit_status' THEN 'held'
                WHEN column_name = 'status' AND table_name = 'dim_motorcycle' THEN 'available'
            END AS fallback,
            if(omitted, fallback, nullif(named[1].literal, '')) AS literal
        FROM given
    )
),
entry AS MATERIALIZED (
    SELECT
        entry_id,
        table_name,
        entered_at,
        bool_and(literal IS NULL OR value IS NOT NULL) AS is_readable,
        CASE WHEN is_readable
            THEN list(if(omitted AND kind = 'time', entered_at::VARCHAR, value) ORDER BY place)
        END AS v,
        bool_and({{cell_is_valid}}) AND {{dates_in_order}} AS is_valid
    FROM cell
    GROUP BY 1, 2, 3
)
