WITH RECURSIVE
    normalised AS (
        SELECT
            customer_id,
            translate(
                trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS address,
            regexp_replace(phone, '[^0-9]', '', 'g') AS digits
        FROM dim_customer
    ),
    contact AS (
        SELECT customer_id, 'email ' || address AS detail FROM normalised WHERE address <> ''
        UNION ALL
        SELECT customer_id, 'phone ' || digits FROM normalised WHERE length(digits) >= 7
    ),
    spoke AS (
        SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY detail) AS b FROM contact
    ),
    link AS (SELECT a, b FROM spoke UNION SELECT b, a FROM spoke),
    -- A group's lowest id reaches every member without passing a lower one.
    reached (start, customer_id) AS (
        SELECT customer_id, customer_id FROM dim_customer
        UNION
        SELECT start, b FROM reached JOIN link ON a = customer_id WHERE b > start
    )
SELECT customer_id, min(start) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY 1
