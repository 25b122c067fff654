WITH chosen AS (FROM fact_rental WHERE status = 'completed')
{{channel_totals}}
