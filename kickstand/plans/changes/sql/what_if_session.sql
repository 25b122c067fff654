WITH
    flagged AS ({{flag_maintenance}}),
    trial (trial, measure, rows_before, rows_during) AS (
        SELECT
            'update',
            status,
            (SELECT count(*) FROM dim_motorcycle WHERE status = seen.status),
            (SELECT count(*) FROM flagged WHERE status = seen.status)
        FROM (SELECT status FROM dim_motorcycle UNION SELECT status FROM flagged) AS seen
        UNION ALL
        SELECT 'delete', 'rentals_remaining', count(*), count(*) FILTER (status <> 'cancelled')
        FROM fact_rental
        UNION ALL
        SELECT
            'insert',
            'promo_999',
            count(*) FILTER (promo_id = 999) AS present,
            if(count(*) FILTER (code = 'DEMO5') > 0, present, 1)
        FROM dim_promo
    )
SELECT *, rows_before AS rows_after FROM trial
