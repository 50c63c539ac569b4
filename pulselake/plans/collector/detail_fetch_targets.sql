-- The issue and pull request calls for each poll's first ten repositories.
WITH pages AS (
    SELECT crawl_batch, event_time, page_no, doc -> '$.items[*]' AS items
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM search_responses)
    WHERE http_status = 200 AND json_type(doc, '$.items') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY crawl_batch, event_time, page_no ORDER BY response_id) = 1
),
listed AS (
    SELECT *, CASE WHEN json_type(item, '$.id') LIKE '%BIGINT' THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS repo_id
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM pages)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY crawl_batch, event_time ORDER BY page_no, item_no) AS place
    FROM listed
    WHERE repo_id IS NOT NULL
)
SELECT
    crawl_batch,
    event_time,
    CAST(place AS INTEGER) AS list_position,
    data_type,
    repo_id,
    md5(repo_id || ':' || data_type || ':' || event_time) AS record_id
FROM (SELECT *, unnest(['issues', 'pulls']) AS data_type FROM placed WHERE place <= 10)
