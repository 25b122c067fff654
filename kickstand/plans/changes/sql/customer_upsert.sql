WITH
    {{parsed_entries}},
    candidate AS (
        SELECT {{customer_columns}}, entered_at, entry_id
        FROM entry
        WHERE table_name = 'dim_customer' AND is_readable AND is_valid
    ),
    winner AS (
        SELECT * EXCLUDE (entered_at, entry_id)
        FROM candidate
        WHERE created_date_key IN (SELECT date_key FROM dim_calendar)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id ORDER BY entered_at DESC, entry_id DESC
        )
    ),
    accepted AS (
        FROM winner
        ANTI JOIN (FROM dim_customer UNION ALL FROM winner) AS other
            ON other.email = winner.email AND other.customer_id <> winner.customer_id
    )
SELECT *, 'kept' AS outcome FROM dim_customer ANTI JOIN accepted USING (customer_id)
UNION ALL
SELECT *, 'updated' FROM accepted SEMI JOIN dim_customer USING (customer_id)
UNION ALL
SELECT *, 'inserted' FROM accepted ANTI JOIN dim_customer USING (customer_id)
