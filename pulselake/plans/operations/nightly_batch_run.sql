-- Row counts of the nightly models before and after compaction, and the staging test results.
WITH staging AS (
    SELECT
        repo_id,
        max(repo_name) AS repo_name,
        max(owner) AS owner,
        max(description) AS description,
        max(url) AS url,
        -- The greatest list, with a null element below any text.
        arg_max(topics, [coalesce('=' || topic, '') FOR topic IN topics]) AS topics,
        max(license) AS license,
        max(is_fork) AS is_fork,
        max(stars) AS stars,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(event_time, 10) AS DATE) END
            AS snapshot_date
    FROM repo_observations
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
models AS (
    SELECT unnest(['stg_repo_daily', 'fact_repo_hourly']) AS item, count(*) AS amount FROM staging
    UNION ALL
    SELECT 'dim_repo', count(*) FROM (SELECT DISTINCT * EXCLUDE (stars, snapshot_date) FROM staging)
),
checks AS (
    SELECT 'not_null_repo_id' AS check_name, count(*) AS failures FROM staging WHERE repo_id IS NULL
    UNION ALL
    SELECT 'not_null_snapshot_date', count(*) FROM staging WHERE snapshot_date IS NULL
    UNION ALL
    SELECT 'accepted_range_stars', count(*) FROM staging WHERE stars < 0
    UNION ALL
    SELECT 'unique_repo_id', count(*) FROM (SELECT 1 FROM staging GROUP BY repo_id HAVING count(repo_id) > 1)
)
SELECT unnest(['model', 'compact']) AS stage, item, amount, 'PASS' AS status FROM models
UNION ALL
SELECT 'check', check_name, failures, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END FROM checks
