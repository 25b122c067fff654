WITH {{parsed_deliveries}}
SELECT delivery_id, {{booking_columns}} FROM delivered WHERE table_name = 'fact_rental'
