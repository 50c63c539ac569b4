-- Each reading's gain over the latest reading at least one day, and seven days, older.
WITH readings AS (
    SELECT record_id, repo_id, _insert_time, stars
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND stars IS NOT NULL
),
points AS (
    SELECT repo_id, _insert_time AS seen_at, max(stars) AS stars FROM readings GROUP BY ALL
)
SELECT r.*, coalesce(r.stars - d.stars, 0) AS stars_1d, coalesce(r.stars - w.stars, 0) AS stars_7d
FROM readings r
ASOF LEFT JOIN points d ON d.repo_id = r.repo_id AND r._insert_time - INTERVAL 24 HOURS >= d.seen_at
ASOF LEFT JOIN points w ON w.repo_id = r.repo_id AND r._insert_time - INTERVAL 168 HOURS >= w.seen_at
