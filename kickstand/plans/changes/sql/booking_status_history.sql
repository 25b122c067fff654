WITH
    seen AS (
        SELECT DISTINCT
            rental_id, change_id, changed_at, if(op = 'delete', 'deleted', status) AS state
        FROM rental_changes
        WHERE state IS NOT NULL
    ),
    marked AS (
        SELECT *, state IS DISTINCT FROM lag(state) OVER in_order AS opens
        FROM seen
        WINDOW in_order AS (PARTITION BY rental_id ORDER BY changed_at, change_id)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER so_far AS period_no
        FROM marked
        WINDOW so_far AS (PARTITION BY rental_id ORDER BY changed_at, change_id)
    )
SELECT
    rental_id,
    period_no,
    state,
    min(changed_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY rental_id ORDER BY period_no) AS valid_to,
    count(*) AS changes
FROM numbered
GROUP BY 1, 2, 3
