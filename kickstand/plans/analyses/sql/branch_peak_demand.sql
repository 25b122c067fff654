WITH
    hire_day AS (
        SELECT
            branch_pickup_id AS branch_id,
            unnest(range(pickup_date, return_date, INTERVAL 1 DAY))::DATE AS day
        FROM ({{dated_bookings}})
        WHERE status IN ('active', 'completed')
    ),
    daily AS (SELECT branch_id, day, count(*) AS on_hire FROM hire_day GROUP BY ALL)
SELECT
    branch_id,
    make_date(year(day), month(day), 1) AS month,
    sum(on_hire)::BIGINT AS hire_days,
    max(on_hire) AS peak_on_hire,
    first(day ORDER BY on_hire DESC, day) AS peak_date
FROM daily
GROUP BY 1, 2
