-- Each repository's daily rows rolled up to months.
WITH daily AS (
    SELECT
        repo_id,
        CAST(_insert_time AS DATE) AS stat_date,
        max(stars) AS stars,
        max(stars) - min(stars) AS stars_delta,
        max(forks) - min(forks) AS forks_delta
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    repo_id,
    strftime(stat_date, '%Y-%m') AS stat_month,
    count(*) AS days_seen,
    max(stars) AS peak_stars,
    arg_max(stars, stat_date) AS closing_stars,
    CAST(coalesce(sum(stars_delta), 0) AS BIGINT) AS stars_added,
    CAST(coalesce(sum(forks_delta), 0) AS BIGINT) AS forks_added
FROM daily
GROUP BY ALL
