WITH
    {{parsed_deliveries}},
    checked AS (FROM declared WHERE is_required AND place > 1),
    tested AS (SELECT *, value IS NULL AS is_broken FROM cell)
{{breach_counts}}
