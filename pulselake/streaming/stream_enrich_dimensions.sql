-- Every readable message with its language's category and its repository's first day.
WITH decoded AS (
    SELECT
        msg_offset,
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END AS repo_id,
        coalesce(doc ->> '$.language', 'Unknown') AS language,
        CASE WHEN json_type(doc, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.stars' AS BIGINT) END AS stars,
        msg_time AS _insert_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages)
    WHERE json_type(doc) = 'OBJECT'
),
dated AS (
    SELECT
        *,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(event_time, 10) AS DATE) END
            AS event_day
    FROM repo_observations
),
repos AS (
    SELECT repo_id, min(event_day) AS first_trending_date FROM dated GROUP BY ALL
)
SELECT
    msg_offset,
    _insert_time AS msg_time,
    repo_id,
    language,
    stars,
    coalesce(category, 'Other') AS category,
    first_trending_date,
    CASE WHEN repo_id IS NOT NULL THEN first_trending_date IS NULL END AS is_new
FROM decoded
LEFT JOIN repos USING (repo_id)
LEFT JOIN language_categories ON language_name = language
