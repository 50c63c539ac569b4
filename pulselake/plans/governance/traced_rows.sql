-- The rows of the three traced tables with their polls, without the load time.
WITH seen AS (SELECT * FROM repo_observations WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL),
readings AS (
    SELECT *, row_number() OVER (
        PARTITION BY repo_id
        ORDER BY _insert_time DESC, record_id DESC, stars DESC, repo_name DESC, language DESC, crawl_batch DESC
    ) AS age
    FROM seen
    WHERE stars IS NOT NULL
),
derived (table_name, repo_id, row_time, source_batch) AS (
    SELECT 'hourly_windows', repo_id, date_trunc('hour', _insert_time) AS hour, max(crawl_batch)
    FROM seen
    WHERE hour + INTERVAL 3610 SECONDS <= (SELECT max(_insert_time) FROM seen)
    GROUP BY ALL
    UNION ALL
    SELECT 'stars_changelog', repo_id, _insert_time, crawl_batch
    FROM (SELECT * FROM readings QUALIFY age = min(age) OVER (PARTITION BY repo_id, _insert_time))
    QUALIFY stars IS DISTINCT FROM lag(stars) OVER (PARTITION BY repo_id ORDER BY _insert_time)
    UNION ALL (
        SELECT 'top_gainers', repo_id, max(_insert_time), first(crawl_batch ORDER BY age)
        FROM readings
        GROUP BY repo_id
        ORDER BY arg_min(stars, age) - arg_max(stars, age) DESC, repo_id
        LIMIT 100
    )
)
SELECT derived.*, coalesce(raw_rows, 0) AS raw_rows
FROM derived
LEFT JOIN (SELECT repo_id, crawl_batch AS source_batch, count(*) AS raw_rows FROM seen GROUP BY ALL)
    USING (repo_id, source_batch)
