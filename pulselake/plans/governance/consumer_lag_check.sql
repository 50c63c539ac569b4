-- Before any ingest, all of a topic's messages are pending; more than 10000 fail the check.
WITH topics AS (
    SELECT 'repo_messages' AS topic, count(*) AS messages, min(msg_offset) AS first, min(msg_time) AS oldest
    FROM repo_messages
    UNION ALL
    SELECT 'detail_messages', count(*), min(msg_offset), min(msg_time) FROM detail_messages
)
SELECT
    topic, messages, messages AS pending, first AS first_pending_offset, oldest AS oldest_pending_time,
    if(pending > 10000, 'FAIL', 'PASS') AS status
FROM topics
