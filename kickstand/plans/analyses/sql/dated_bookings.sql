-- Every booking with its three dates, each null if the calendar lacks the key.
SELECT
    *,
    (SELECT date_value FROM dim_calendar WHERE date_key = booking_date_key) AS booking_date,
    (SELECT date_value FROM dim_calendar WHERE date_key = pickup_date_key) AS pickup_date,
    (SELECT date_value FROM dim_calendar WHERE date_key = return_date_key) AS return_date
FROM fact_rental
