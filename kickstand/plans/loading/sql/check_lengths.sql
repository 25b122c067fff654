SELECT delivery_id, customer_id, nationality, length(rtrim(nationality, ' '))::INTEGER AS characters
FROM ({{csv_customer_load}})
WHERE characters <> 2
