-- Each repository's totals for the five-minute windows that ended at least ten seconds before the newest row.
WITH totals AS (
    SELECT
        repo_id,
        time_bucket(INTERVAL 5 MINUTES, _insert_time) AS window_start,
        count(*) AS observations,
        max(stars) AS current_stars,
        max(stars) - min(stars) AS stars_increment,
        max(forks) - min(forks) AS forks_increment
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM totals
WHERE window_start + INTERVAL 5 MINUTES
    <= (SELECT max(_insert_time) - INTERVAL 10 SECONDS FROM repo_observations WHERE repo_id IS NOT NULL)
