-- Each repository's latest observation.
SELECT
    repo_id, repo_name, description, url, language, stars, forks, open_issues, topic_text AS topics, owner,
    license, is_fork, crawl_batch, _insert_time AS updated_at
FROM (
    SELECT *, CASE WHEN topics IS NOT NULL THEN coalesce(array_to_string(topics, ','), '') END AS topic_text
    FROM repo_observations
)
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo_id
    ORDER BY _insert_time DESC, record_id DESC, repo_name DESC, description DESC, url DESC, language DESC,
        stars DESC, forks DESC, open_issues DESC, topic_text DESC, owner DESC, license DESC, is_fork DESC,
        crawl_batch DESC
) = 1
