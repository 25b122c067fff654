SELECT
    rental_id,
    change_id AS last_change_id,
    changed_at,
    status,
    total_amount,
    count(*) OVER (PARTITION BY rental_id) AS changes
FROM (SELECT DISTINCT * FROM rental_changes)
QUALIFY op <> 'delete'
    AND row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC, change_id DESC) = 1
