-- Each day's totals, hottest language and fastest-growing repository.
WITH hourly AS (
    SELECT
        repo_id,
        CAST(_insert_time AS DATE) AS stat_date,
        hour(_insert_time) AS clock_hour,
        max(repo_name) AS repo_name,
        max(language) AS language,
        coalesce(max(stars) - min(stars), 0) AS stars,
        coalesce(max(forks) - min(forks), 0) AS forks
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
),
repos AS (
    SELECT stat_date, repo_id, coalesce(max(repo_name), '') AS repo_name, sum(stars) AS stars, sum(forks) AS forks
    FROM hourly
    GROUP BY ALL
),
hottest AS (
    SELECT stat_date, first(language ORDER BY stars DESC, language) AS hottest_language
    FROM (SELECT stat_date, language, sum(stars) AS stars FROM hourly GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    stat_date,
    CAST(count(*) AS INTEGER) AS total_trending_repos,
    CAST(sum(stars) AS BIGINT) AS total_stars_added,
    CAST(sum(forks) AS BIGINT) AS total_forks_added,
    sum(stars) / count(*) AS avg_daily_stars,
    hottest_language,
    first(repo_name ORDER BY stars DESC, repo_id) AS fastest_growing_repo
FROM repos JOIN hottest USING (stat_date)
GROUP BY ALL
