-- All stars added, and the mean over days of the stars added per repository.
WITH hourly AS (
    SELECT
        repo_id,
        strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot,
        coalesce(max(stars) - min(stars), 0) AS increment
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT sum(increment) AS stars_added, count(DISTINCT repo_id) AS repos FROM hourly GROUP BY left(hour_slot, 10)
)
SELECT
    count(*) AS day_cnt,
    CAST(coalesce(sum(stars_added), 0) AS BIGINT) AS total_stars_added,
    coalesce(avg(stars_added / repos), 0) AS avg_daily_stars
FROM daily
