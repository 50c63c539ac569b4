-- Each repository's record, gain and places over the stored observations and the messages together.
WITH both_sources AS (
    SELECT record_id, repo_id, repo_name, language, stars, _insert_time FROM repo_observations
    UNION ALL
    SELECT
        doc ->> '$.record_id',
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END,
        doc ->> '$.repo_name',
        coalesce(doc ->> '$.language', 'Unknown'),
        CASE WHEN json_type(doc, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.stars' AS BIGINT) END,
        msg_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages)
    WHERE json_type(doc) = 'OBJECT'
),
seen AS (SELECT * FROM both_sources WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL),
records AS (
    SELECT repo_id, repo_name, _insert_time AS updated_at
    FROM seen
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY _insert_time DESC, record_id DESC, repo_name DESC) = 1
),
readings AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY repo_id ORDER BY _insert_time DESC, record_id DESC, stars DESC, repo_name DESC, language DESC
        ) AS age,
        time_bucket(INTERVAL 5 MINUTES, max(_insert_time) OVER (PARTITION BY repo_id))
            - time_bucket(INTERVAL 5 MINUTES, _insert_time) AS behind
    FROM seen
    WHERE stars IS NOT NULL
),
gains AS (
    SELECT
        repo_id, arg_min(language, age) AS language, arg_min(stars, age) AS last_stars,
        last_stars - arg_max(stars, age) AS stars_delta,
        max(stars) FILTER (behind = INTERVAL 0 MINUTES) - max(stars) FILTER (behind = INTERVAL 5 MINUTES) AS change
    FROM readings
    GROUP BY repo_id
),
ranked AS (
    SELECT
        *,
        row_number() OVER (ORDER BY stars_delta DESC, repo_id) AS overall,
        row_number() OVER (PARTITION BY language ORDER BY stars_delta DESC, repo_id) AS in_language
    FROM gains
)
SELECT
    records.*, language, last_stars AS stars, stars_delta, if(overall <= 100, overall, NULL)::INT AS global_place,
    if(in_language <= 100, in_language, NULL)::INT AS language_place, change AS five_minute_delta
FROM records LEFT JOIN ranked USING (repo_id)
