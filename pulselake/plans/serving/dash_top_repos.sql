-- The 100 pairs of name and language with most stars.
WITH hourly AS (
    SELECT
        repo_id,
        strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot,
        max(repo_name) AS repo_name,
        max(language) AS language,
        max(stars) AS stars,
        coalesce(max(stars) - min(stars), 0) AS increment
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
),
repos AS (
    SELECT repo_name, language, max(stars) AS current_stars, CAST(sum(increment) AS BIGINT) AS stars_increment
    FROM hourly
    GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY current_stars DESC, repo_name, language) AS INTEGER) AS place, *
FROM repos
QUALIFY place <= 100
