-- Spells out every window, so it suits small tables with unique ids only.
WITH words AS (
    SELECT doc_id, unnest(range(len(list))) AS place, unnest(list) AS word, len(list) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 50 <= n_words
),
seen AS (
    SELECT doc_id, place, true AS is_seen FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
),
judged AS (
    SELECT doc_id, place, word, count(is_seen) OVER behind > 0 AS removed
    FROM words LEFT JOIN seen USING (doc_id, place)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
