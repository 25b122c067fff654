-- Whether a cell's value is in its column's closed list; null if it is null or has none.
CASE table_name || '.' || column_name
    WHEN 'dim_promo.discount_type' THEN value IN ('percent', 'fixed')
    WHEN 'dim_motorcycle.category' THEN value IN ('scooter', 'manual')
    WHEN 'dim_motorcycle.status' THEN value IN ('available', 'maintenance', 'unavailable')
    WHEN 'fact_rental.deposit_status' THEN value IN ('held', 'released', 'partially_used')
    WHEN 'fact_rental.status' THEN value IN ('active', 'completed', 'cancelled', 'no_show')
END
