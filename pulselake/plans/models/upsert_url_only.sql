-- Each repository as first seen, with the address it was last seen under.
SELECT repo_id, repo_name, owner, language, stars, last_value(url) OVER history AS url, _insert_time AS registered_at
FROM repo_observations
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
WINDOW history AS (
    PARTITION BY repo_id
    ORDER BY _insert_time, record_id NULLS FIRST, repo_name NULLS FIRST, owner NULLS FIRST, language,
        stars NULLS FIRST, url NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER history = 1
