-- Per delivery and checked column, how many of the tested cells are broken.
SELECT
    delivery_id,
    table_name,
    column_name AS rule,
    count(line_id) AS rows_checked,
    count(*) FILTER (is_broken) AS violations
FROM file
JOIN checked USING (table_name)
LEFT JOIN tested USING (delivery_id, table_name, column_name)
GROUP BY 1, 2, 3
