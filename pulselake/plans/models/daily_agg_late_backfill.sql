-- The daily table over stored observations and new messages together.
WITH decoded AS (
    SELECT
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END AS repo_id,
        CASE WHEN json_type(doc, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.stars' AS BIGINT) END AS stars,
        CASE WHEN json_type(doc, '$.forks') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.forks' AS BIGINT) END AS forks,
        msg_time AS _insert_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages)
    WHERE json_type(doc) = 'OBJECT'
),
versions AS (
    SELECT repo_id, stars, forks, _insert_time, false AS is_new FROM repo_observations
    UNION ALL
    SELECT *, true FROM decoded
)
SELECT
    repo_id,
    strftime(_insert_time, '%Y-%m-%d') AS stat_date,
    max(stars) AS total_stars,
    max(stars) - min(stars) AS daily_stars_delta,
    max(forks) AS total_forks,
    max(forks) - min(forks) AS daily_forks_delta,
    max(_insert_time) AS etl_time,
    bool_or(is_new) AS refreshed
FROM versions
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
GROUP BY ALL
