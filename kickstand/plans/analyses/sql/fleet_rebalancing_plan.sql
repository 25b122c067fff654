WITH
    trip AS ({{completed_trips}}),
    balance AS (
        SELECT
            province_id,
            branch_id,
            (SELECT count(*) FROM trip WHERE target = branch_id)
                - (SELECT count(*) FROM trip WHERE origin = branch_id) AS gain
        FROM dim_branch
    ),
    unit AS (SELECT *, unnest(range(abs(gain))) FROM balance),
    queued AS (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY province_id, sign(gain) ORDER BY abs(gain) DESC, branch_id
            ) AS place
        FROM unit
    )
SELECT
    province_id,
    spare.branch_id AS from_branch_id,
    vacancy.branch_id AS to_branch_id,
    count(*) AS motorcycles
FROM queued AS spare JOIN queued AS vacancy USING (province_id, place)
WHERE spare.gain > 0 AND vacancy.gain < 0
GROUP BY ALL
