-- Whether a cell's value keeps every row rule that concerns its column alone.
(
    (value IS NOT NULL OR NOT is_required)
    AND ifnull({{range_verdict}}, true)
    AND ifnull({{domain_verdict}}, true)
    AND ifnull(column_name <> 'nationality' OR length(rtrim(value, ' ')) = 2, true)
)
