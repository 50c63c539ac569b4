-- Hourly totals and ranges per repository, ranked within each hour.
WITH hourly AS (
    SELECT
        repo_id,
        strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot,
        max(repo_name) AS repo_name,
        max(language) AS language,
        max(stars) AS current_stars,
        max(stars) - min(stars) AS stars_increment,
        max(forks) - min(forks) AS forks_increment
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    repo_id, repo_name, language, hour_slot, current_stars, stars_increment, forks_increment,
    row_number() OVER (PARTITION BY hour_slot ORDER BY current_stars DESC, repo_id) AS rank_by_stars,
    row_number() OVER (PARTITION BY hour_slot, language ORDER BY current_stars DESC, repo_id) AS rank_by_language
FROM hourly
