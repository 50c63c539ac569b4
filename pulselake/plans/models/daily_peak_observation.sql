-- The observation with most stars per repository and event day.
WITH dated AS (
    SELECT
        *,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(event_time, 10) AS DATE) END
            AS event_day
    FROM repo_observations
)
SELECT
    repo_id, event_day AS snapshot_date, record_id, repo_name, language, stars, forks, crawl_batch, _insert_time,
    count(*) OVER (PARTITION BY repo_id, event_day) - 1 AS dropped_rows
FROM dated
WHERE repo_id IS NOT NULL AND event_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo_id, event_day
    ORDER BY stars DESC, _insert_time DESC, record_id DESC, repo_name DESC, language DESC, forks DESC,
        crawl_batch DESC
) = 1
