-- The failures of each declared test on the staging model.
WITH staging AS (
    SELECT
        repo_id,
        max(stars) AS stars,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(event_time, 10) AS DATE) END
            AS snapshot_date
    FROM repo_observations
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
checks AS (
    SELECT 'not_null_repo_id' AS check_name, count(*) AS failures FROM staging WHERE repo_id IS NULL
    UNION ALL
    SELECT 'not_null_snapshot_date', count(*) FROM staging WHERE snapshot_date IS NULL
    UNION ALL
    SELECT 'accepted_range_stars', count(*) FROM staging WHERE stars < 0
    UNION ALL
    SELECT 'unique_repo_id', count(*) FROM (SELECT 1 FROM staging GROUP BY repo_id HAVING count(repo_id) > 1)
    UNION ALL
    SELECT 'unique_repo_day', count(*)
    FROM (SELECT 1 FROM staging GROUP BY repo_id, snapshot_date HAVING count(*) > 1)
)
SELECT
    check_name,
    CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    failures,
    (SELECT count(*) FROM staging) AS checked_rows
FROM checks
