-- The typed columns of a booking, from the list of its values v.
v[1]::BIGINT AS rental_id,
v[2] AS booking_reference,
v[3]::BIGINT AS customer_id,
v[4]::BIGINT AS motorcycle_id,
v[5]::BIGINT AS branch_pickup_id,
v[6]::BIGINT AS branch_return_id,
v[7]::BIGINT AS channel_id,
v[8]::BIGINT AS payment_method_id,
v[9]::BIGINT AS promo_id,
v[10]::BIGINT AS booking_date_key,
v[11]::BIGINT AS pickup_date_key,
v[12]::BIGINT AS return_date_key,
v[13]::INTEGER AS rental_days,
v[14]::DECIMAL(12, 2) AS daily_rate,
v[15]::DECIMAL(12, 2) AS subtotal,
v[16]::DECIMAL(12, 2) AS discount_amount,
v[17]::DECIMAL(12, 2) AS tax_amount,
v[18]::DECIMAL(12, 2) AS total_amount,
v[19]::DECIMAL(12, 2) AS deposit_amount,
v[20] AS deposit_status,
v[21]::DECIMAL(12, 2) AS damage_fee,
v[22]::DECIMAL(12, 2) AS traffic_fines,
v[23] AS status,
v[24]::TIMESTAMP AS created_at
