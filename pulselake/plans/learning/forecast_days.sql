-- The rows of star_count_forecast, without the prediction.
SELECT
    repo_id,
    stat_date,
    lag(stat_date) OVER history AS previous_date,
    lag(actual_stars) OVER history AS previous_stars,
    actual_stars
FROM (
    SELECT repo_id, CAST(_insert_time AS DATE) AS stat_date, max(stars) AS actual_stars
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND stars >= 0
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY repo_id ORDER BY stat_date)
QUALIFY previous_date IS NOT NULL AND stat_date >= DATE '2026-06-15'
