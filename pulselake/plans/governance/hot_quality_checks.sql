-- The failures of each test on the hot table; a counter may be null in 1% of the rows before it fails.
WITH hot AS (
    SELECT repo_id, repo_name, strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot, stars, stars_1d, forks
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND repo_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, hour_slot
        ORDER BY _insert_time DESC, record_id DESC, repo_name DESC, language DESC,
            stars DESC, stars_1d DESC, forks DESC
    ) = 1
),
checks AS (
    SELECT 'unique_key' AS check_name, count(*) AS failures, 0 AS tolerance
    FROM (SELECT 1 FROM hot GROUP BY repo_id, hour_slot HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_repo_id', count(*) - count(repo_id), 0 FROM hot
    UNION ALL SELECT 'not_null_repo_name', count(*) - count(repo_name), 0 FROM hot
    UNION ALL SELECT 'not_null_hour_slot', count(*) - count(hour_slot), 0 FROM hot
    UNION ALL SELECT 'filled_current_stars', count(*) - count(stars), 0.01 FROM hot
    UNION ALL SELECT 'filled_stars_increment', count(*) - count(stars_1d), 0.01 FROM hot
    UNION ALL SELECT 'filled_forks_increment', count(*) - count(forks), 0.01 FROM hot
)
SELECT
    check_name,
    CASE WHEN failures = 0 THEN 'PASS' WHEN failures <= tolerance * checked_rows THEN 'WARN' ELSE 'FAIL' END AS status,
    failures,
    checked_rows
FROM (SELECT *, (SELECT count(*) FROM hot) AS checked_rows FROM checks)
