WITH
    {{parsed_deliveries}},
    checked AS (FROM (SELECT *, '' AS value FROM declared) WHERE {{domain_verdict}} IS NOT NULL),
    tested AS (SELECT *, NOT {{domain_verdict}} AS is_broken FROM cell)
{{breach_counts}}
