-- Totals per day and language over each repository's last row of the day.
WITH latest AS (
    SELECT strftime(_insert_time, '%Y-%m-%d') AS stat_date, language, stars, forks
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, stat_date
        ORDER BY _insert_time DESC, record_id DESC, language DESC, stars DESC, forks DESC
    ) = 1
)
SELECT
    stat_date,
    language,
    count(*) AS repo_cnt,
    CAST(coalesce(sum(stars), 0) AS BIGINT) AS total_stars,
    CAST(coalesce(sum(forks), 0) AS BIGINT) AS total_forks
FROM latest
GROUP BY ALL
