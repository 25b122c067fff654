-- Common table expressions that put the newest faultless delivery in place of the nine tables,
-- as far as the views read them.
{{parsed_deliveries}},
{{line_outcomes}},
loaded AS MATERIALIZED (
    FROM delivered WHERE delivery_id = (SELECT max(delivery_id) FROM faultless)
),
fact_rental AS (SELECT {{booking_columns}} FROM loaded WHERE table_name = 'fact_rental'),
dim_province (province_id, province_name, autonomous_community) AS (
    SELECT v[1], v[2], v[3] FROM loaded WHERE table_name = 'dim_province'
),
dim_calendar (date_key, date_value) AS (
    SELECT v[1]::BIGINT, v[2]::DATE FROM loaded WHERE table_name = 'dim_calendar'
),
dim_channel (channel_id, channel_name) AS (
    SELECT v[1]::BIGINT, v[2] FROM loaded WHERE table_name = 'dim_channel'
),
dim_payment_method (payment_method_id, method_name) AS (
    SELECT v[1]::BIGINT, v[2] FROM loaded WHERE table_name = 'dim_payment_method'
),
dim_promo (promo_id, code) AS (
    SELECT v[1]::BIGINT, v[2] FROM loaded WHERE table_name = 'dim_promo'
),
dim_branch (branch_id, branch_name, city, province_id) AS (
    SELECT v[1]::BIGINT, v[2], v[3], v[4] FROM loaded WHERE table_name = 'dim_branch'
),
dim_motorcycle (motorcycle_id, brand, model, category, engine_cc) AS (
    SELECT v[1]::BIGINT, v[3], v[4], v[5], v[6] FROM loaded WHERE table_name = 'dim_motorcycle'
),
dim_customer (customer_id, first_name, last_name, nationality, is_tourist) AS (
    SELECT v[1]::BIGINT, v[2], v[3], v[6], v[7] FROM loaded WHERE table_name = 'dim_customer'
)
