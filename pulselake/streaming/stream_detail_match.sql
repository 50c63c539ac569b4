-- Detail messages paired with the observations of the same poll up to ten minutes before.
WITH seen AS (
    SELECT
        msg_offset,
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END AS repo_id,
        doc ->> '$.crawl_batch' AS crawl_batch,
        CASE WHEN json_type(doc, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.stars' AS BIGINT) END AS stars,
        msg_time AS _insert_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages)
    WHERE json_type(doc) = 'OBJECT'
),
detail AS (
    SELECT
        msg_offset,
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END AS repo_id,
        doc ->> '$.crawl_batch' AS crawl_batch,
        doc ->> '$.data_type' AS data_type,
        msg_time AS _insert_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM detail_messages)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    seen.msg_offset AS observation_offset,
    detail.msg_offset AS detail_offset,
    repo_id,
    crawl_batch,
    stars,
    data_type,
    (epoch_us(detail._insert_time) - epoch_us(seen._insert_time)) // 1000 AS wait_ms
FROM seen JOIN detail USING (repo_id, crawl_batch)
WHERE detail._insert_time BETWEEN seen._insert_time AND seen._insert_time + INTERVAL 10 MINUTES
