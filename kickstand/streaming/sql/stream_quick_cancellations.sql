SELECT DISTINCT
    booked.change_id AS insert_change_id,
    cancelled.change_id AS cancel_change_id,
    rental_id,
    booked.changed_at AS booked_at,
    cancelled.changed_at AS cancelled_at,
    booked.channel_id,
    booked.total_amount
FROM rental_changes AS booked JOIN rental_changes AS cancelled USING (rental_id)
WHERE booked.op = 'insert'
    AND cancelled.op = 'update'
    AND cancelled.status = 'cancelled'
    AND cancelled_at BETWEEN booked_at AND booked_at + INTERVAL 24 HOURS
