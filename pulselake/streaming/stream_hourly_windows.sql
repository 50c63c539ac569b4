-- Each repository's totals for the hours that ended at least ten seconds before the newest row.
WITH hourly AS (
    SELECT
        repo_id,
        date_trunc('hour', _insert_time) AS window_start,
        count(*) AS observations,
        max(stars) AS current_stars,
        max(stars) - min(stars) AS stars_increment,
        max(forks) - min(forks) AS forks_increment
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM hourly
WHERE window_start + INTERVAL 1 HOUR
    <= (SELECT max(_insert_time) - INTERVAL 10 SECONDS FROM repo_observations WHERE repo_id IS NOT NULL)
