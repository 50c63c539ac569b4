-- Each language's stars over all repository-days, and its share.
WITH daily AS (
    SELECT
        repo_id,
        CAST(_insert_time AS DATE) AS stat_date,
        max(language) AS language,
        max(stars) AS stars
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
),
languages AS (
    SELECT language, CAST(coalesce(sum(stars), 0) AS BIGINT) AS total_stars FROM daily GROUP BY ALL
)
SELECT *, total_stars / nullif(sum(total_stars) OVER (), 0) AS share
FROM languages
