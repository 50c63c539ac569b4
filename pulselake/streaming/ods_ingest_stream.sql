-- The raw observation table after all messages have been ingested.
WITH decoded AS (
    SELECT
        doc ->> '$.record_id' AS record_id,
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END AS repo_id,
        doc ->> '$.repo_name' AS repo_name,
        doc ->> '$.description' AS description,
        doc ->> '$.url' AS url,
        coalesce(doc ->> '$.language', 'Unknown') AS language,
        CASE WHEN json_type(doc, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.stars' AS BIGINT) END AS stars,
        CASE WHEN json_type(doc, '$.forks') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.forks' AS BIGINT) END AS forks,
        CASE WHEN json_type(doc, '$.daily_stars') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.daily_stars' AS BIGINT) END AS daily_stars,
        CASE WHEN json_type(doc, '$.stars_1d') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.stars_1d' AS BIGINT) END AS stars_1d,
        CASE WHEN json_type(doc, '$.stars_7d') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.stars_7d' AS BIGINT) END AS stars_7d,
        CASE WHEN json_type(doc, '$.topics') = 'ARRAY' THEN doc ->> '$.topics[*]' END AS topics,
        doc ->> '$.owner' AS owner,
        coalesce(doc ->> '$.license', '') AS license,
        CASE WHEN json_type(doc, '$.is_fork') = 'BOOLEAN' THEN CAST(doc ->> '$.is_fork' AS BOOLEAN) END AS is_fork,
        doc ->> '$.created_at' AS created_at,
        CASE WHEN json_type(doc, '$.open_issues') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.open_issues' AS BIGINT) END AS open_issues,
        doc ->> '$.crawl_batch' AS crawl_batch,
        doc ->> '$.event_time' AS event_time,
        msg_time AS _insert_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    * EXCLUDE (_insert_time)
        REPLACE (CASE WHEN topics IS NOT NULL THEN coalesce(array_to_string(topics, ','), '') END AS topics),
    CAST(NULL AS VARCHAR) AS raw_json,
    _insert_time
FROM decoded
