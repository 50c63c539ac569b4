-- Repositories, stars, leader and growth per day and language.
WITH daily AS (
    SELECT
        repo_id,
        CAST(_insert_time AS DATE) AS stat_date,
        max(repo_name) AS repo_name,
        max(language) AS language,
        max(stars) AS stars
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
),
trend AS (
    SELECT
        stat_date,
        language,
        CAST(count(*) AS INTEGER) AS repo_cnt,
        CAST(coalesce(sum(stars), 0) AS BIGINT) AS total_stars,
        coalesce(sum(stars) / nullif(count(stars), 0), 0) AS avg_stars,
        first(coalesce(repo_name, '') ORDER BY stars DESC, repo_id) AS top_repo
    FROM daily
    GROUP BY ALL
)
SELECT
    *,
    coalesce((total_stars - lag(total_stars) OVER history) / nullif(lag(total_stars) OVER history, 0), 0)
        AS stars_growth_rate
FROM trend
WINDOW history AS (PARTITION BY language ORDER BY stat_date)
