-- Whether the list of a row's values v keeps the order of a booking's three date keys.
(
    table_name <> 'fact_rental'
    OR ifnull(try_cast(v[10] AS BIGINT) <= try_cast(v[11] AS BIGINT), true)
    AND ifnull(try_cast(v[11] AS BIGINT) <= try_cast(v[12] AS BIGINT), true)
)
