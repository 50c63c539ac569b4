-- The polls and raw rows behind each row of the language trend.
WITH feeding AS (
    SELECT
        CAST(_insert_time AS DATE) AS stat_date,
        max(language) OVER (PARTITION BY repo_id, stat_date) AS language,
        crawl_batch, repo_id, _insert_time
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
)
SELECT
    stat_date,
    language,
    crawl_batch,
    count(*) AS raw_rows,
    count(DISTINCT repo_id) AS repo_cnt,
    min(_insert_time) AS first_time,
    max(_insert_time) AS last_time
FROM feeding
GROUP BY ALL
