-- Whether a cell's value is within its column's bounds; null if it is null or has none.
CASE
    WHEN column_name = 'day_of_month' THEN try_cast(value AS INTEGER) BETWEEN 1 AND 31
    WHEN column_name = 'month' THEN try_cast(value AS INTEGER) BETWEEN 1 AND 12
    WHEN column_name = 'year' THEN try_cast(value AS INTEGER) BETWEEN 1900 AND 2100
    WHEN column_name = 'date_key' THEN try_cast(value AS BIGINT) BETWEEN 19000101 AND 29991231
    WHEN column_name = 'model_year' THEN try_cast(value AS INTEGER) BETWEEN 1990 AND 2100
    WHEN kind IN ('int', 'rate') THEN try_cast(value AS DECIMAL(14, 2)) > 0
    WHEN kind = 'money' THEN try_cast(value AS DECIMAL(14, 2)) >= 0
END
