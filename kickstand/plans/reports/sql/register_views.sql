WITH probe (object_name, object_kind, row_count, net) AS (
    SELECT 'dim_province', 'table', count(*), NULL FROM dim_province UNION ALL
    SELECT 'dim_calendar', 'table', count(*), NULL FROM dim_calendar UNION ALL
    SELECT 'dim_channel', 'table', count(*), NULL FROM dim_channel UNION ALL
    SELECT 'dim_payment_method', 'table', count(*), NULL FROM dim_payment_method UNION ALL
    SELECT 'dim_promo', 'table', count(*), NULL FROM dim_promo UNION ALL
    SELECT 'dim_branch', 'table', count(*), NULL FROM dim_branch UNION ALL
    SELECT 'dim_motorcycle', 'table', count(*), NULL FROM dim_motorcycle UNION ALL
    SELECT 'dim_customer', 'table', count(*), NULL FROM dim_customer UNION ALL
    SELECT 'fact_rental', 'table', count(*), NULL FROM fact_rental UNION ALL
    SELECT 'vw_rental_enriched', 'view', count(*), ifnull(sum(net_before_tax), 0)
    FROM ({{rental_enriched}}) UNION ALL
    SELECT 'vw_rental_summary', 'view', count(*), ifnull(sum(revenue_net_before_tax_eur), 0)
    FROM ({{rental_summary}}) UNION ALL
    SELECT 'fn_rental_net_revenue', 'function', NULL, ifnull(sum(revenue_net_before_tax_eur), 0)
    FROM ({{gross_vs_net_revenue}})
)
SELECT object_name, object_kind, row_count, net::DECIMAL(22, 2) AS net_eur FROM probe
