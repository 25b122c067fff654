-- The province-by-month summary of the relations bookings, branches, provinces and days.
SELECT
    autonomous_community AS pickup_autonomous_community,
    province_name AS pickup_province,
    make_date(year(date_value), month(date_value), 1) AS booking_month,
    count(*) AS total_bookings,
    count_if(status = 'completed')::BIGINT AS completed_bookings,
    count_if(status IN ('cancelled', 'no_show'))::BIGINT AS lost_bookings,
    (lost_bookings * 100000 // total_bookings * 0.001)::DECIMAL(5, 2) AS lost_booking_rate_pct,
    sum(total_amount)::DECIMAL(22, 2) AS revenue_gross_eur,
    sum(subtotal - discount_amount)::DECIMAL(22, 2) AS revenue_net_before_tax_eur,
    (sum(rental_days)::BIGINT * 1000 // total_bookings * 0.001)::DECIMAL(10, 2) AS avg_rental_days,
    count_if(greatest(damage_fee, traffic_fines) > 0)::BIGINT AS incident_count
FROM bookings
JOIN branches ON branch_id = branch_pickup_id
JOIN provinces USING (province_id)
JOIN days ON date_key = booking_date_key
GROUP BY 1, 2, 3
