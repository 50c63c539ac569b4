WITH docs AS (
    SELECT
        row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc, start, count(*) OVER (PARTITION BY doc, first, second, third) AS times
    FROM (
        SELECT
            doc, unnest(range(len(words))) AS start,
            unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
        FROM docs
    )
    WHERE third IS NOT NULL
),
repeats AS (
    SELECT doc, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc, unnest([start, start + 1, start + 2]) AS place FROM windows WHERE times > 1)
    GROUP BY doc
),
hosted AS (
    SELECT doc, source, body, md5(body) AS content, count(DISTINCT md5(body)) OVER (PARTITION BY source) AS host_texts
    FROM docs
),
lines AS (
    SELECT
        *, regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(array_to_string(words, ' '), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT doc, source, content, host_texts, unnest(string_split(body, chr(10))) AS line FROM hosted)
    WHERE len(words) > 0
),
line_totals AS (
    SELECT
        doc, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (texts > 10 AND (100 * texts > host_texts OR texts > 100)) AS lost_lines,
        sum(len(words)) FILTER (texts > 10 AND (100 * texts > host_texts OR texts > 100)) AS lost_words
    FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS texts FROM lines)
    GROUP BY doc
),
figures AS (
    SELECT
        doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(lost_lines, 0) AS n_boilerplate_lines, coalesce(lost_words, 0)::BIGINT AS n_boilerplate_words
    FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN line_totals USING (doc)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - n_boilerplate_words >= 25 AND 100 * n_boilerplate_words <= 70 * n_words AS kept,
    n_boilerplate_lines, n_boilerplate_words
FROM figures
