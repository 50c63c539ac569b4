-- The ten greatest gains from each five-minute window to the next.
WITH peaks AS (
    SELECT
        repo_id,
        time_bucket(INTERVAL 5 MINUTES, _insert_time) AS window_start,
        max(stars) AS stars
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND stars IS NOT NULL
    GROUP BY ALL
)
SELECT
    later.window_start,
    CAST(row_number() OVER (
        PARTITION BY later.window_start ORDER BY later.stars - earlier.stars DESC, later.repo_id
    ) AS INTEGER) AS place,
    later.repo_id,
    later.stars,
    later.stars - earlier.stars AS stars_delta
FROM peaks later
JOIN peaks earlier
    ON earlier.repo_id = later.repo_id AND earlier.window_start = later.window_start - INTERVAL 5 MINUTES
QUALIFY place <= 10
