-- Stars added per hour and language in the seven days before 2026-06-29 12:00.
WITH hourly AS (
    SELECT
        repo_id,
        strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot,
        max(language) AS language,
        coalesce(max(stars) - min(stars), 0) AS increment
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
)
SELECT hour_slot, language, CAST(sum(increment) AS BIGINT) AS stars_increment
FROM hourly
WHERE hour_slot >= '2026-06-22/12' AND hour_slot < '2026-06-29/12'
GROUP BY ALL
