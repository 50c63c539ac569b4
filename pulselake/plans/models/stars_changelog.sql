-- Every change of a repository's stars, with the value before and after.
WITH readings AS (
    SELECT repo_id, repo_name, language, stars, _insert_time
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND stars IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, _insert_time ORDER BY record_id DESC, stars DESC, repo_name DESC, language DESC
    ) = 1
)
SELECT
    repo_id,
    repo_name,
    language,
    lag(stars) OVER (PARTITION BY repo_id ORDER BY _insert_time) AS stars_before,
    stars AS stars_after,
    stars - stars_before AS stars_delta,
    strftime(_insert_time, '%Y-%m-%d') AS snapshot_date,
    _insert_time AS event_time
FROM readings
QUALIFY stars IS DISTINCT FROM stars_before
