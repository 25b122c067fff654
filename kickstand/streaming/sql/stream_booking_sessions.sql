WITH
    marked AS (
        SELECT *, changed_at > lag(changed_at) OVER in_order + INTERVAL 30 MINUTES AS opens
        FROM (SELECT DISTINCT * FROM rental_changes)
        WHERE op = 'insert' AND customer_id IS NOT NULL
        WINDOW in_order AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER so_far AS session_no
        FROM marked
        WINDOW so_far AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
    )
SELECT
    customer_id,
    min(changed_at) AS session_start,
    max(changed_at) AS session_end,
    count(*) AS inserts,
    sum(ifnull(total_amount, 0))::DECIMAL(22, 2) AS revenue_gross_eur
FROM numbered
GROUP BY customer_id, session_no
