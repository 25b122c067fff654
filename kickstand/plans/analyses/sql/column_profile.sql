WITH
    counted AS (
        SELECT
            table_name, column_name, value, count(*) AS n,
            if(kind IN ('text', 'flag', 'date', 'time'), 0, try_cast(value AS DECIMAL(22, 2)))
                AS size
        FROM ({{spelled_cells}})
        GROUP BY table_name, column_name, kind, value, exact_value
    ),
    figures AS (
        SELECT
            table_name, column_name,
            sum(n) AS all_rows,
            sum(n) FILTER (value IS NULL) AS null_rows,
            count(value) AS distinct_values,
            any_value(value ORDER BY size, value) AS min_value,
            any_value(value ORDER BY size DESC, value DESC) AS max_value,
            any_value(value ORDER BY n DESC, size, value) AS top_value,
            max(n) FILTER (value IS NOT NULL) AS top_rows
        FROM counted
        GROUP BY 1, 2
    )
SELECT
    table_name, column_name,
    ifnull(all_rows, 0)::BIGINT AS row_count,
    ifnull(null_rows, 0)::BIGINT AS null_count,
    ifnull(distinct_values, 0) AS distinct_count,
    min_value, max_value, top_value,
    ifnull(top_rows, 0) AS top_count
FROM ({{declared_columns}}) LEFT JOIN figures USING (table_name, column_name)
