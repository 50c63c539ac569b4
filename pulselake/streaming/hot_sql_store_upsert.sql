-- Each repository's last named message of every hour.
WITH decoded AS (
    SELECT
        doc ->> '$.record_id' AS record_id,
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END AS repo_id,
        doc ->> '$.repo_name' AS repo_name,
        coalesce(doc ->> '$.language', 'Unknown') AS language,
        CASE WHEN json_type(doc, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.stars' AS BIGINT) END AS stars,
        CASE WHEN json_type(doc, '$.stars_1d') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.stars_1d' AS BIGINT) END AS stars_1d,
        CASE WHEN json_type(doc, '$.forks') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.forks' AS BIGINT) END AS forks,
        msg_time AS _insert_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    repo_id,
    repo_name,
    language,
    strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot,
    stars AS current_stars,
    stars_1d AS stars_increment,
    forks AS forks_increment,
    0 AS rank_by_stars,
    0 AS rank_by_language,
    _insert_time AS update_time
FROM decoded
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND repo_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo_id, hour_slot
    ORDER BY _insert_time DESC, record_id DESC, repo_name DESC, language DESC,
        stars DESC, stars_1d DESC, forks DESC
) = 1
