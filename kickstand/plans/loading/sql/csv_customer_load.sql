WITH {{parsed_deliveries}}
SELECT delivery_id, {{customer_columns}} FROM delivered WHERE table_name = 'dim_customer'
