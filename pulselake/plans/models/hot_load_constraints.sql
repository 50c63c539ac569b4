-- Every observation as a hot row with defaults filled in, and the required columns it lacks.
SELECT
    repo_id,
    repo_name,
    language,
    strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot,
    coalesce(stars, 0) AS current_stars,
    coalesce(stars_1d, 0) AS stars_increment,
    coalesce(forks, 0) AS forks_increment,
    999999 AS rank_by_stars,
    999999 AS rank_by_language,
    repo_id IS NOT NULL AND _insert_time IS NOT NULL AND repo_name IS NOT NULL AS accepted,
    concat_ws(
        ',',
        CASE WHEN repo_id IS NULL THEN 'repo_id' END,
        CASE WHEN repo_name IS NULL THEN 'repo_name' END,
        CASE WHEN _insert_time IS NULL THEN 'hour_slot' END
    ) AS missing
FROM repo_observations
