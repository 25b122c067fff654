WITH {{loaded_tables}}
FROM ({{rental_summary}})
