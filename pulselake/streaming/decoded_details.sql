-- The raw detail table after all messages have been ingested, payloads without white space.
WITH decoded AS (
    SELECT
        doc ->> '$.record_id' AS record_id,
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END AS repo_id,
        doc ->> '$.data_type' AS data_type,
        doc ->> '$.payload' AS payload,
        doc ->> '$.crawl_batch' AS crawl_batch,
        doc ->> '$.event_time' AS event_time,
        msg_time AS _insert_time,
        CASE WHEN json_type(doc, '$.payload') = 'ARRAY' THEN json_array_length(doc, '$.payload') END AS entries
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM detail_messages)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT * EXCLUDE (entries), CAST(entries AS INTEGER) AS payload_entries
FROM decoded
