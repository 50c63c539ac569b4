-- Each repository-day's current version, with figures over all of its versions.
SELECT
    repo_id, strftime(_insert_time, '%Y-%m-%d') AS snapshot_date, language, stars, forks, _insert_time AS etl_time,
    count(*) OVER versions AS additions,
    count(*) OVER versions - 1 AS retractions,
    max(stars) OVER versions AS total_stars,
    max(stars) OVER versions - min(stars) OVER versions AS daily_stars_delta
FROM repo_observations
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
WINDOW versions AS (PARTITION BY repo_id, _insert_time::DATE)
QUALIFY row_number() OVER (
    versions ORDER BY _insert_time DESC, record_id DESC, repo_name DESC, description DESC, url DESC, language DESC,
        stars DESC, forks DESC
) = 1
