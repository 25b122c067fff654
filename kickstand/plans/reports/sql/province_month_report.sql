SELECT
    row_number() OVER (ORDER BY booking_month, pickup_autonomous_community, pickup_province)
        AS line_no,
    *
FROM ({{rental_summary}})
ORDER BY 1
