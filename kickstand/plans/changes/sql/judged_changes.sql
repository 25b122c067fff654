-- Each change once, with whether it is sound.
SELECT *, op = 'delete' OR op IN ('insert', 'update') AND {{booking_is_sound}} AS is_sound
FROM (SELECT DISTINCT * FROM rental_changes)
