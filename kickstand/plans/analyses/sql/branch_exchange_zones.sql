WITH RECURSIVE
    trip AS ({{completed_trips}}),
    link AS (SELECT origin, target FROM trip INTERSECT SELECT target, origin FROM trip),
    -- A zone's lowest id reaches every member without passing a lower one.
    reached (start, branch_id) AS (
        SELECT branch_id, branch_id FROM dim_branch
        UNION
        SELECT start, target FROM reached JOIN link ON origin = branch_id WHERE target > start
    ),
    zoned AS (SELECT branch_id, min(start) AS zone_id FROM reached GROUP BY 1)
SELECT
    *,
    count(*) OVER (PARTITION BY zone_id) AS zone_branches,
    (
        SELECT count(*)
        FROM trip JOIN zoned AS far ON far.branch_id = target
        WHERE origin = home.branch_id AND far.zone_id <> home.zone_id
    ) AS leaving_bookings
FROM zoned AS home
