-- The repository-days whose last hot row doesn't show the day's maximum stars.
WITH compared AS (
    SELECT
        repo_id,
        strftime(_insert_time, '%Y-%m-%d') AS stat_date,
        max(stars) AS cold_stars,
        first(stars ORDER BY _insert_time DESC, record_id DESC, stars DESC) FILTER (repo_name IS NOT NULL)
            AS hot_stars,
        count(DISTINCT hour(_insert_time)) FILTER (repo_name IS NOT NULL) AS hot_rows
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(hot_rows = 0, 'missing_in_hot', 'stars_differ') AS problem
FROM compared
WHERE hot_rows = 0 OR hot_stars IS DISTINCT FROM cold_stars
