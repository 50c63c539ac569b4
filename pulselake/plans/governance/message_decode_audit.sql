-- Messages per topic, day and outcome of decoding.
WITH messages AS (
    SELECT 'repo_messages' AS topic, *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages
    UNION ALL
    SELECT 'detail_messages', *, TRY_CAST(msg_value AS JSON) FROM detail_messages
)
SELECT
    topic,
    CAST(msg_time AS DATE) AS msg_date,
    CASE
        WHEN msg_value IS NULL OR regexp_full_match(msg_value, '[ \t\r\n]*') THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN list_bool_or([
            json_type(number) != 'NULL'
                AND (json_type(number) NOT LIKE '%BIGINT' OR TRY_CAST(number ->> '$' AS BIGINT) IS NULL)
            FOR number IN json_extract(doc, ['$.repo_id', '$.stars', '$.forks', '$.open_issues'])
        ]) THEN 'wrong_type'
        WHEN list_count(json_extract_string(doc, ['$.record_id', '$.repo_id', '$.event_time'])) < 3
            THEN 'incomplete'
        ELSE 'ok'
    END AS outcome,
    count(*) AS messages,
    min(msg_offset) AS first_offset
FROM messages
GROUP BY ALL
