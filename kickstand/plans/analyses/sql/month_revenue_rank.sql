WITH takings AS ({{monthly_revenue}})
SELECT
    month,
    revenue_gross_eur,
    (
        SELECT count(DISTINCT revenue_gross_eur)
        FROM takings
        WHERE revenue_gross_eur >= this.revenue_gross_eur
    ) AS revenue_rank
FROM takings AS this
ORDER BY 3, 1
