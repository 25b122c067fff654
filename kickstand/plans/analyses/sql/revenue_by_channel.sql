WITH chosen AS (FROM fact_rental)
{{channel_totals}}
