WITH
    one_way AS (
        FROM ({{dated_bookings}})
        WHERE status = 'completed'
            AND branch_pickup_id <> branch_return_id
            AND pickup_date IS NOT NULL
            AND return_date IS NOT NULL
    ),
    movement (branch_id, day, gain) AS (
        SELECT branch_pickup_id, pickup_date, -1 FROM one_way
        UNION ALL
        SELECT branch_return_id, return_date, 1 FROM one_way
    )
SELECT
    branch_id,
    make_date(year(day), month(day), 1) AS month,
    count(*) FILTER (gain < 0) AS departures,
    count(*) FILTER (gain > 0) AS arrivals,
    sum(gain)::BIGINT AS net_gain,
    (sum(net_gain) OVER (PARTITION BY branch_id ORDER BY month))::BIGINT AS running_gain
FROM movement
GROUP BY 1, 2
