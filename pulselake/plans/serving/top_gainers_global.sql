-- The 100 repositories with the greatest gain from first to last reading.
WITH gains AS (
    SELECT repo_id, repo_name, language, stars, stars - first_value(stars) OVER history AS stars_delta
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND stars IS NOT NULL
    WINDOW history AS (
        PARTITION BY repo_id ORDER BY _insert_time, record_id NULLS FIRST, stars, repo_name NULLS FIRST, language
    )
    QUALIFY row_number() OVER history = count(*) OVER (PARTITION BY repo_id)
)
SELECT CAST(row_number() OVER (ORDER BY stars_delta DESC, repo_id) AS INTEGER) AS place, *
FROM gains
QUALIFY place <= 100
