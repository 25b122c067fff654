WITH RECURSIVE
    trip AS ({{completed_trips}}),
    transition AS (
        SELECT
            branch_id AS origin,
            ifnull(target, branch_id) AS destination,
            count(*) / sum(count(*)) OVER (PARTITION BY branch_id) AS chance
        FROM dim_branch LEFT JOIN trip ON trip.origin = branch_id
        GROUP BY 1, 2
    ),
    spread (step, branch_id, part) AS (
        SELECT 0, origin, count(*) / sum(count(*)) OVER () FROM trip GROUP BY origin
        UNION ALL
        SELECT step + 1, destination, sum(part * chance)
        FROM spread JOIN transition ON origin = branch_id
        WHERE step < 20
        GROUP BY 1, 2
    )
SELECT
    branch_id,
    sum(if(step = 0, part, 0)) AS start_share,
    sum(if(step = 20, part, 0)) AS final_share
FROM dim_branch LEFT JOIN spread USING (branch_id)
GROUP BY 1
