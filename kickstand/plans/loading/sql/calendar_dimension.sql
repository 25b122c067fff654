WITH every_day AS (SELECT DATE '1900-01-01' + unnest(range(73414))::INTEGER AS d)
SELECT
    strftime(d, '%Y%m%d')::BIGINT AS date_key,
    d AS date_value,
    day(d)::SMALLINT AS day_of_month,
    month(d)::SMALLINT AS month,
    year(d)::SMALLINT AS year,
    dayname(d) AS day_name,
    monthname(d) AS month_name,
    day_name IN ('Saturday', 'Sunday') AS is_weekend,
    strftime(d, '%Y%m%d')::BIGINT NOT IN (SELECT date_key FROM dim_calendar) AS is_new
FROM every_day
