-- The value of a literal of some kind in one standard spelling; null if it isn't readable.
CASE
    WHEN kind = 'text' THEN literal
    WHEN kind = 'flag' AND literal IN ('True', 'False') THEN literal
    WHEN kind IN ('id', 'int', 'small') AND regexp_full_match(literal, '-?[0-9]+(\.0+)?')
        THEN CASE kind
            WHEN 'id' THEN try_cast(split_part(literal, '.', 1) AS BIGINT)
            WHEN 'int' THEN try_cast(split_part(literal, '.', 1) AS INTEGER)
            ELSE try_cast(split_part(literal, '.', 1) AS SMALLINT)
        END::VARCHAR
    WHEN kind IN ('money', 'rate')
        AND regexp_full_match(literal, '-?[0-9]+(\.[0-9]+)?')
        AND abs(try_cast(literal AS DECIMAL(30, 2))) < if(kind = 'money', 10000000000, 100000000)
        THEN try_cast(literal AS DECIMAL(30, 2))::VARCHAR
    WHEN kind = 'date'
        AND length(literal) = 10
        AND try_cast(literal AS DATE)::VARCHAR = literal THEN literal
    WHEN kind = 'time'
        AND length(literal) = 19
        AND try_cast(literal AS TIMESTAMP)::VARCHAR = literal THEN literal
END
