SELECT *
FROM (
    VALUES
        ('dim_branch', (SELECT count(*) FROM dim_branch)),
        ('dim_calendar', (SELECT count(*) FROM dim_calendar)),
        ('dim_customer', (SELECT count(*) FROM dim_customer)),
        ('dim_motorcycle', (SELECT count(*) FROM dim_motorcycle)),
        ('fact_rental', (SELECT count(*) FROM fact_rental))
) AS sizes (table_name, "rows")
ORDER BY 1
