-- Each day's 100 repositories with the widest range of stars.
WITH daily AS (
    SELECT
        repo_id,
        strftime(_insert_time, '%Y-%m-%d') AS stat_date,
        max(stars) AS stars,
        max(stars) - min(stars) AS stars_delta
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND stars IS NOT NULL
    GROUP BY ALL
)
SELECT
    stat_date,
    CAST(row_number() OVER (PARTITION BY stat_date ORDER BY stars_delta DESC, repo_id) AS INTEGER) AS place,
    * EXCLUDE (stat_date)
FROM daily
QUALIFY place <= 100
