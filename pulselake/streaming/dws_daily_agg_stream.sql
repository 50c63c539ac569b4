-- Totals and ranges per repository and day, over all of its observations.
SELECT
    repo_id,
    max(repo_name) AS repo_name,
    max(language) AS language,
    max(stars) AS total_stars,
    max(stars) - min(stars) AS daily_stars_delta,
    max(forks) AS total_forks,
    max(forks) - min(forks) AS daily_forks_delta,
    max(open_issues) AS open_issues_cnt,
    CAST(0 AS DOUBLE) AS avg_response_hours,
    CAST(0 AS BIGINT) AS contributor_cnt,
    strftime(_insert_time, '%Y-%m-%d') AS stat_date,
    max(_insert_time) AS etl_time
FROM repo_observations
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
GROUP BY repo_id, stat_date
