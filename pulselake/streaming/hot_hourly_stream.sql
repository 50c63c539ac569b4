-- Each repository's last named observation of every hour.
SELECT
    repo_id,
    repo_name,
    language,
    strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot,
    stars AS current_stars,
    stars_1d AS stars_increment,
    forks AS forks_increment,
    0 AS rank_by_stars,
    0 AS rank_by_language,
    _insert_time AS update_time
FROM repo_observations
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND repo_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo_id, hour_slot
    ORDER BY _insert_time DESC, record_id DESC, repo_name DESC, language DESC,
        stars DESC, stars_1d DESC, forks DESC
) = 1
