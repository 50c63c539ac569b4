-- The earliest row of every record id.
SELECT record_id, repo_id, repo_name, language, stars, forks, crawl_batch, event_time, _insert_time
FROM repo_observations
WHERE record_id IS NOT NULL AND _insert_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY _insert_time, repo_id NULLS FIRST, repo_name NULLS FIRST, language, stars NULLS FIRST,
        forks NULLS FIRST, crawl_batch NULLS FIRST, event_time NULLS FIRST
) = 1
