WITH takings AS ({{monthly_revenue}})
SELECT
    *,
    (SELECT sum(revenue_gross_eur) FROM takings WHERE month <= this.month)::DECIMAL(22, 2)
        AS revenue_running_eur
FROM takings AS this
ORDER BY 1
