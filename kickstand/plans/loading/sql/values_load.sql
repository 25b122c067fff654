WITH {{parsed_entries}}
SELECT
    entry_id,
    v[1]::BIGINT AS motorcycle_id,
    v[2] AS plate,
    v[3] AS brand,
    v[4] AS model,
    v[5] AS category,
    v[6]::INTEGER AS engine_cc,
    v[7]::SMALLINT AS model_year,
    v[8] AS color,
    v[9]::BOOLEAN AS has_gps,
    v[10] AS status
FROM entry
WHERE table_name = 'dim_motorcycle' AND is_readable
