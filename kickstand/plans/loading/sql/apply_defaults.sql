WITH {{parsed_entries}}
SELECT entry_id, table_name, column_name, value AS final_value, omitted AS defaulted
FROM cell
WHERE fallback IS NOT NULL AND entry_id IN (SELECT entry_id FROM entry WHERE is_readable)
