-- Whether the columns of a booking keep the fact's row rules and foreign keys; never null.
ifnull(
    rental_id IS NOT NULL
    AND booking_reference IS NOT NULL
    AND created_at IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM dim_customer)
    AND motorcycle_id IN (SELECT motorcycle_id FROM dim_motorcycle)
    AND branch_pickup_id IN (SELECT branch_id FROM dim_branch)
    AND branch_return_id IN (SELECT branch_id FROM dim_branch)
    AND channel_id IN (SELECT channel_id FROM dim_channel)
    AND payment_method_id IN (SELECT payment_method_id FROM dim_payment_method)
    AND (promo_id IS NULL OR promo_id IN (SELECT promo_id FROM dim_promo))
    AND booking_date_key IN (SELECT date_key FROM dim_calendar)
    AND pickup_date_key IN (SELECT date_key FROM dim_calendar)
    AND return_date_key IN (SELECT date_key FROM dim_calendar)
    AND pickup_date_key BETWEEN booking_date_key AND return_date_key
    AND rental_days > 0
    AND daily_rate >= 0 AND subtotal >= 0 AND discount_amount >= 0 AND tax_amount >= 0
    AND total_amount >= 0 AND deposit_amount >= 0 AND damage_fee >= 0 AND traffic_fines >= 0
    AND deposit_status IN ('held', 'released', 'partially_used')
    AND status IN ('active', 'completed', 'cancelled', 'no_show'),
    false
)
