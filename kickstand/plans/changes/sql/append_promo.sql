WITH
    {{parsed_entries}},
    tested AS (
        SELECT
            entry_id,
            v[1]::BIGINT AS promo_id,
            v[2] AS code,
            v[3] AS discount_type,
            v[4]::DECIMAL(10, 2) AS discount_value,
            v[5] AS description,
            CASE
                WHEN NOT is_readable THEN 'unreadable'
                WHEN NOT is_valid THEN 'invalid'
                WHEN v[1]::BIGINT IN (SELECT promo_id FROM dim_promo) THEN 'exists'
                WHEN v[2] IN (SELECT code FROM dim_promo) THEN 'exists'
            END AS fault
        FROM entry
        WHERE table_name = 'dim_promo'
    )
SELECT
    * EXCLUDE (fault),
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN entry_id > min(entry_id) OVER (PARTITION BY fault, promo_id) THEN 'repeated'
        WHEN entry_id > min(entry_id) OVER (PARTITION BY fault, code) THEN 'repeated'
        ELSE 'inserted'
    END AS outcome
FROM tested
