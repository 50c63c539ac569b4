-- What the raw, snapshot, daily and hot tables hold for each repository-day of the messages.
WITH decoded AS (
    SELECT
        doc ->> '$.record_id' AS record_id,
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END AS repo_id,
        doc ->> '$.repo_name' AS repo_name,
        CASE WHEN json_type(doc, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.stars' AS BIGINT) END AS stars,
        msg_time AS _insert_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages)
    WHERE json_type(doc) = 'OBJECT'
),
marked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY repo_id, CAST(_insert_time AS DATE) ORDER BY _insert_time DESC, record_id DESC, stars DESC
        ) = 1 AS closes_day,
        repo_name IS NOT NULL AND row_number() OVER (
            PARTITION BY repo_id, date_trunc('hour', _insert_time), repo_name IS NULL
            ORDER BY _insert_time DESC, record_id DESC, stars DESC
        ) = 1 AS is_hot
    FROM decoded
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
)
SELECT
    repo_id,
    strftime(_insert_time, '%Y-%m-%d') AS stat_date,
    count(*) AS raw_rows,
    max(stars) FILTER (closes_day) AS snapshot_stars,
    max(stars) AS total_stars,
    max(stars) - min(stars) AS daily_stars_delta,
    count(*) FILTER (is_hot) AS hot_rows,
    CAST(coalesce(sum(stars) FILTER (is_hot), 0) AS BIGINT) AS hot_stars
FROM marked
GROUP BY ALL
