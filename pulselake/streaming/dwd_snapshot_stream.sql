-- Each repository's last observation of every day.
SELECT
    repo_id,
    repo_name,
    description,
    url,
    language AS primary_language,
    stars,
    forks,
    daily_stars,
    stars_1d,
    stars_7d,
    topic_text AS topics,
    open_issues,
    CAST(0 AS BIGINT) AS closed_issues,
    CAST(0 AS BIGINT) AS contributor_count,
    strftime(_insert_time, '%Y-%m-%d') AS snapshot_date,
    _insert_time AS etl_time
FROM (
    SELECT *, CASE WHEN topics IS NOT NULL THEN coalesce(array_to_string(topics, ','), '') END AS topic_text
    FROM repo_observations
)
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo_id, snapshot_date
    ORDER BY _insert_time DESC, record_id DESC, repo_name DESC, description DESC, url DESC, language DESC,
        stars DESC, forks DESC, daily_stars DESC, stars_1d DESC, stars_7d DESC, topic_text DESC, open_issues DESC
) = 1
