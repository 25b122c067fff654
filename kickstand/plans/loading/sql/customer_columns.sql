-- The typed columns of a customer, from the list of its values v.
v[1]::BIGINT AS customer_id,
v[2] AS first_name,
v[3] AS last_name,
v[4] AS email,
v[5] AS phone,
v[6] AS nationality,
v[7]::BOOLEAN AS is_tourist,
v[8]::BIGINT AS created_date_key
