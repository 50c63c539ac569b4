-- The observations listed in successful search responses.
WITH items AS (
    SELECT crawl_batch, event_time, unnest(TRY_CAST(body AS JSON) -> '$.items[*]') AS item
    FROM search_responses
    WHERE http_status = 200
),
observations AS (
    SELECT
        CASE WHEN json_type(item, '$.id') LIKE '%BIGINT' THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS repo_id,
        CASE WHEN json_type(item, '$.full_name') = 'VARCHAR' THEN item ->> '$.full_name' END AS repo_name,
        CASE WHEN json_type(item, '$.description') IS NULL THEN ''
            WHEN json_type(item, '$.description') = 'VARCHAR' THEN item ->> '$.description' END AS description,
        CASE WHEN json_type(item, '$.html_url') = 'VARCHAR' THEN item ->> '$.html_url' END AS url,
        CASE WHEN json_type(item, '$.language') IS NULL THEN 'Unknown'
            WHEN json_type(item, '$.language') = 'VARCHAR' THEN item ->> '$.language' END AS language,
        CASE WHEN json_type(item, '$.stargazers_count') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.stargazers_count' AS BIGINT) END AS stars,
        CASE WHEN json_type(item, '$.forks_count') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.forks_count' AS BIGINT) END AS forks,
        CAST(0 AS BIGINT) AS daily_stars,
        CAST(0 AS BIGINT) AS stars_1d,
        CAST(0 AS BIGINT) AS stars_7d,
        CASE WHEN json_type(item, '$.topics') IS NULL THEN ''
            WHEN json_type(item, '$.topics') = 'ARRAY' THEN coalesce(array_to_string(
                [tag ->> '$' FOR tag IN json_extract(item, '$.topics[*]') IF json_type(tag) = 'VARCHAR'], ','
            ), '') END AS topics,
        coalesce(CASE WHEN json_type(item, '$.owner.login') = 'VARCHAR' THEN item ->> '$.owner.login' END, '') AS owner,
        coalesce(CASE WHEN json_type(item, '$.license.spdx_id') = 'VARCHAR'
            THEN item ->> '$.license.spdx_id' END, '') AS license,
        CASE WHEN json_type(item, '$.fork') IS NULL THEN false
            WHEN json_type(item, '$.fork') = 'BOOLEAN' THEN CAST(item ->> '$.fork' AS BOOLEAN) END AS is_fork,
        CASE WHEN json_type(item, '$.created_at') IS NULL THEN ''
            WHEN json_type(item, '$.created_at') = 'VARCHAR' THEN item ->> '$.created_at' END AS created_at,
        CASE WHEN json_type(item, '$.open_issues_count') IS NULL THEN 0
            WHEN json_type(item, '$.open_issues_count') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> '$.open_issues_count' AS BIGINT) END AS open_issues,
        crawl_batch,
        event_time
    FROM items
)
SELECT md5(repo_id || ':' || event_time) AS record_id, *
FROM observations
WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND url IS NOT NULL
    AND stars IS NOT NULL AND forks IS NOT NULL
