FROM ({{rental_enriched}}) ORDER BY rental_id LIMIT 10
