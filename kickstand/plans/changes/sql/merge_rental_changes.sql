WITH winner AS (
    FROM ({{judged_changes}})
    WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM fact_rental ANTI JOIN winner USING (rental_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, received_at, is_sound), change_id AS last_change_id
FROM winner
WHERE op <> 'delete'
