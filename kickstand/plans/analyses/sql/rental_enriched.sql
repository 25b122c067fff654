SELECT
    rental_id, booking_reference, booking.status AS rental_status, deposit_status, created_at,
    customer_id, first_name, last_name, nationality, is_tourist,
    motorcycle_id, brand, model AS motorcycle_model, category AS motorcycle_category, engine_cc,
    branch_pickup_id AS pickup_branch_id, origin.branch_name AS pickup_branch_name,
    origin.city AS pickup_city, province_name AS pickup_province,
    autonomous_community AS pickup_autonomous_community,
    branch_return_id AS return_branch_id, target.branch_name AS return_branch_name,
    channel_name, method_name AS payment_method, ifnull(code, 'NO_PROMO') AS promo_code,
    booking_date, pickup_date, return_date,
    rental_days, daily_rate, subtotal, discount_amount,
    subtotal - discount_amount AS net_before_tax, tax_amount, total_amount,
    deposit_amount, damage_fee, traffic_fines,
    greatest(damage_fee, traffic_fines) > 0 AS has_incident
FROM ({{dated_bookings}}) AS booking
JOIN dim_customer USING (customer_id)
JOIN dim_motorcycle USING (motorcycle_id)
JOIN dim_channel USING (channel_id)
JOIN dim_payment_method USING (payment_method_id)
JOIN (FROM dim_branch JOIN dim_province USING (province_id)) AS origin
    ON origin.branch_id = branch_pickup_id
JOIN dim_branch AS target ON target.branch_id = branch_return_id
LEFT JOIN dim_promo USING (promo_id)
WHERE booking_date IS NOT NULL AND pickup_date IS NOT NULL AND return_date IS NOT NULL
