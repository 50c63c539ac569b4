-- Closed issues, hours to close and pull request authors for every observed repository-day.
WITH entries AS (
    SELECT repo_id, data_type, _insert_time, unnest(TRY_CAST(payload AS JSON) -> '$[*]') AS entry
    FROM repo_details
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND data_type IN ('issues', 'pulls')
),
sightings AS (
    SELECT
        repo_id,
        strftime(_insert_time, '%Y-%m-%d') AS stat_date,
        data_type,
        CASE WHEN json_type(entry, '$.id') LIKE '%BIGINT' THEN TRY_CAST(entry ->> '$.id' AS BIGINT) END AS entry_id,
        entry ->> '$.state' AS state,
        entry ->> '$.user.login' AS author,
        CASE WHEN regexp_full_match(entry ->> '$.created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(entry ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
        CASE WHEN regexp_full_match(entry ->> '$.closed_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(entry ->> '$.closed_at', '%Y-%m-%dT%H:%M:%SZ') END AS closed_at
    FROM entries
    WHERE entry_id IS NOT NULL
),
closed AS (
    SELECT repo_id, stat_date, entry_id, max(epoch(closed_at) - epoch(created_at)) / 3600 AS response_hours
    FROM sightings
    WHERE data_type = 'issues' AND state = 'closed'
    GROUP BY ALL
),
authors AS (
    SELECT repo_id, stat_date, count(DISTINCT author)
        AS author_cnt FROM sightings WHERE data_type = 'pulls' GROUP BY ALL
),
observed AS (
    SELECT DISTINCT repo_id, strftime(_insert_time, '%Y-%m-%d') AS stat_date
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
)
SELECT
    repo_id,
    stat_date,
    count(entry_id) AS closed_issues,
    coalesce(avg(response_hours), 0) AS avg_response_hours,
    coalesce(max(author_cnt), 0) AS contributor_cnt
FROM observed LEFT JOIN closed USING (repo_id, stat_date) LEFT JOIN authors USING (repo_id, stat_date)
GROUP BY ALL
