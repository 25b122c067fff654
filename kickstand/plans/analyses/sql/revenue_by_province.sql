WITH chosen AS (FROM fact_rental)
{{province_totals}}
