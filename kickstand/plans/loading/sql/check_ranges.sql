WITH
    {{parsed_deliveries}},
    checked AS (FROM (SELECT *, '1' AS value FROM declared) WHERE {{range_verdict}} IS NOT NULL),
    tested AS (SELECT *, NOT {{range_verdict}} AS is_broken FROM cell)
{{breach_counts}}
