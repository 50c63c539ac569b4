-- Repository-days ranked by stars over all dates, overall and within language.
WITH staging AS (
    SELECT
        repo_id,
        max(repo_name) AS repo_name,
        max(language) AS language,
        max(stars) AS stars,
        max(forks) AS forks,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(event_time, 10) AS DATE) END
            AS snapshot_date
    FROM repo_observations
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    repo_id,
    repo_name,
    language,
    strftime(snapshot_date, '%Y-%m-%d/00') AS hour_slot,
    stars AS current_stars,
    stars - stars AS stars_increment,
    forks - forks AS forks_increment,
    row_number() OVER (ORDER BY stars DESC, repo_id, snapshot_date) AS rank_by_stars,
    row_number() OVER (PARTITION BY language ORDER BY stars DESC, repo_id, snapshot_date) AS rank_by_language
FROM staging
