SELECT rental_id, (return_date - pickup_date)::INTEGER AS days_between
FROM ({{dated_bookings}})
WHERE days_between IS NOT NULL
