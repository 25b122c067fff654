WITH
    {{parsed_entries}},
    typed AS (
        SELECT entry_id, {{booking_columns}}, is_readable
        FROM entry
        WHERE table_name = 'fact_rental'
    ),
    tested AS (
        SELECT
            * EXCLUDE (is_readable),
            CASE
                WHEN NOT is_readable THEN 'unreadable'
                WHEN NOT {{booking_is_sound}} THEN 'invalid'
                WHEN rental_id IN (SELECT rental_id FROM fact_rental) THEN 'exists'
                WHEN booking_reference IN (SELECT booking_reference FROM fact_rental) THEN 'exists'
            END AS fault
        FROM typed
    )
SELECT
    * EXCLUDE (fault),
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN entry_id > min(entry_id) OVER (PARTITION BY fault, rental_id) THEN 'repeated'
        WHEN entry_id > min(entry_id) OVER (PARTITION BY fault, booking_reference) THEN 'repeated'
        ELSE 'inserted'
    END AS outcome
FROM tested
