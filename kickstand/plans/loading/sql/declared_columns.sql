-- Every column of the star with its position, type, parent table and the rules on it alone.
WITH
    layout (table_name, unique_column, definition) AS (
        VALUES
            ('dim_province', 'province_name', 'province_id:id province_name autonomous_community'),
            (
                'dim_calendar', 'date_value',
                'date_key:id date_value:date day_of_month:small month:small year:small day_name '
                || 'month_name is_weekend:flag'
            ),
            ('dim_channel', 'channel_name', 'channel_id:id channel_name'),
            ('dim_payment_method', 'method_name', 'payment_method_id:id method_name'),
            ('dim_promo', 'code', 'promo_id:id code discount_type discount_value:rate description'),
            (
                'dim_branch', 'branch_name',
                'branch_id:id branch_name city province_id:id:dim_province address timezone'
            ),
            (
                'dim_motorcycle', 'plate',
                'motorcycle_id:id plate brand model category engine_cc:int model_year:small color '
                || 'has_gps:flag status'
            ),
            (
                'dim_customer', 'email',
                'customer_id:id first_name last_name email phone nationality is_tourist:flag '
                || 'created_date_key:id:dim_calendar'
            ),
            (
                'fact_rental', 'booking_reference',
                'rental_id:id booking_reference customer_id:id:dim_customer '
                || 'motorcycle_id:id:dim_motorcycle branch_pickup_id:id:dim_branch '
                || 'branch_return_id:id:dim_branch channel_id:id:dim_channel '
                || 'payment_method_id:id:dim_payment_method promo_id:id:dim_promo '
                || 'booking_date_key:id:dim_calendar pickup_date_key:id:dim_calendar '
                || 'return_date_key:id:dim_calendar rental_days:int daily_rate:money '
                || 'subtotal:money discount_amount:money tax_amount:money total_amount:money '
                || 'deposit_amount:money deposit_status damage_fee:money traffic_fines:money '
                || 'status created_at:time'
            )
    ),
    listed AS (
        SELECT
            table_name,
            unique_column,
            string_split(unnest(string_split(definition, ' ')), ':') AS parts,
            generate_subscripts(string_split(definition, ' '), 1) AS place
        FROM layout
    )
SELECT
    table_name,
    place,
    parts[1] AS column_name,
    ifnull(parts[2], 'text') AS kind,
    parts[3] AS parent,
    column_name = unique_column AS is_unique,
    place = 1 OR column_name NOT IN ('description', 'phone', 'promo_id') AS is_required
FROM listed
