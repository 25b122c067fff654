WITH
    split AS MATERIALIZED (
        SELECT
            row_number() OVER () AS row_no, doc_id, source AS host, ifnull(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [
                line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')
            ] AS lines
        FROM documents
    ),
    word AS (
        SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ),
    phrase AS (
        SELECT row_no, place, [word, lead(word) OVER in_text, lead(word, 2) OVER in_text] AS phrase
        FROM word
        WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
    ),
    covered AS (
        SELECT row_no, count(DISTINCT place) AS covered_words
        FROM (
            SELECT row_no, unnest([place, place + 1, place + 2]) AS place
            FROM (FROM phrase QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
        )
        GROUP BY 1
    ),
    measured AS MATERIALIZED (
        SELECT
            doc_id, host,
            len(words) AS n_words,
            length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
            len(lines) AS n_lines,
            n_lines - len(list_distinct(lines)) AS n_dup_lines,
            ifnull(covered_words, 0) AS n_repeat_words,
            n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
            base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * n_lines AS rule_failed
        FROM split LEFT JOIN covered USING (row_no)
    ),
    hosts AS (
        SELECT
            host, count(*) AS n, avg(rule_failed::INTEGER) AS rate,
            sum(sum(rule_failed::INTEGER)) OVER () / sum(n) OVER () AS mean
        FROM measured
        WHERE host IS NOT NULL
        GROUP BY 1
    ),
    prior AS (
        SELECT
            (sum(n * (rate - mean) ** 2 / nullif(mean * (1 - mean), 0)) - count(*) + 1)
                / nullif(sum(n) - sum(n * n) / sum(n) - count(*) + 1, 0) AS spread
        FROM hosts
    ),
    shrunk AS (
        SELECT
            host,
            if(spread > 0, 1 / least(spread, 1) - 1, NULL) AS prior_documents,
            ifnull((n * rate + prior_documents * mean) / (n + prior_documents), mean)
                AS host_failure_rate
        FROM (SELECT *, (FROM prior) AS spread FROM hosts)
    )
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND ifnull(host_failure_rate <= 0.5, true) AS kept,
    n_lines, rule_failed, host, host_failure_rate,
    ifnull(host_failure_rate > 0.5, false) AS host_failed
FROM measured LEFT JOIN shrunk USING (host)
