WITH seen AS (
    SELECT date_key FROM dim_calendar
    UNION
    SELECT unnest([booking_date_key, pickup_date_key, return_date_key]) FROM rental_changes
)
SELECT
    date_key,
    try_cast(
        nullif(
            regexp_replace(date_key::VARCHAR, '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'),
            date_key::VARCHAR
        ) AS DATE
    ) AS as_date,
    ifnull(as_date = date_value, false) AS in_calendar
FROM seen LEFT JOIN dim_calendar USING (date_key)
WHERE date_key IS NOT NULL
