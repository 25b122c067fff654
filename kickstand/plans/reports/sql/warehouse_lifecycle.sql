WITH
    merged AS MATERIALIZED ({{merge_rental_changes}}),
    seen AS (
        SELECT 'delivered' AS state, * FROM (WITH {{loaded_tables}} FROM ({{register_views}}))
        UNION ALL
        SELECT 'given', * FROM ({{register_views}})
        UNION ALL
        SELECT 'merged', * FROM (WITH fact_rental AS (FROM merged) FROM ({{register_views}}))
        UNION ALL
        SELECT 'purged', *
        FROM (
            WITH fact_rental AS (FROM merged WHERE status <> 'cancelled') FROM ({{register_views}})
        )
    ),
    stages (stage_no, stage, state) AS (
        VALUES
            (1, 'delivery', 'delivered'),
            (2, 'replace', 'given'),
            (3, 'merge', 'merged'),
            (4, 'purge', 'purged'),
            (5, 'reload', 'given'),
            (6, 'remerge', 'merged')
    )
SELECT stage_no, stage, object_name, row_count, net_eur FROM stages JOIN seen USING (state)
