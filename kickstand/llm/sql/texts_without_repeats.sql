WITH
    given AS MATERIALIZED (SELECT doc_id, ifnull(text, '') AS body FROM documents),
    line AS MATERIALIZED (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
        FROM (SELECT DISTINCT doc_id, string_split(body, chr(10)) AS lines FROM given)
    ),
    filled AS (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
        FROM line
        WHERE content <> ''
    ),
    passage AS (
        SELECT
            doc_id, line_no, lead(line_no, 2) OVER in_text AS last_no,
            [content, lead(content) OVER in_text, lead(content, 2) OVER in_text] AS passage
        FROM filled
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY line_no)
        QUALIFY last_no IS NOT NULL
    ),
    covered AS (
        SELECT DISTINCT doc_id AS id, unnest(range(line_no, last_no + 1)) AS gone
        FROM (
            FROM passage
            QUALIFY rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS FIRST, line_no) > 1
        )
    ),
    marked AS (
        SELECT
            *,
            if(lag(gone) OVER in_text IS NULL, ',' || gone, '')
                || if(lead(gone) OVER in_text IS NULL, '-' || gone, '') AS span_ends
        FROM line LEFT JOIN covered ON id IS NOT DISTINCT FROM doc_id AND gone = line_no
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY line_no)
    ),
    cleaned AS (
        SELECT
            doc_id,
            ifnull(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS text,
            count(*) AS n_lines,
            count(gone) AS n_removed,
            ifnull(string_agg(span_ends, '' ORDER BY line_no), '')[2:] AS removed_spans
        FROM marked
        GROUP BY 1
    )
SELECT cleaned.* FROM given JOIN cleaned ON given.doc_id IS NOT DISTINCT FROM cleaned.doc_id
