-- Stars added by category and owner, with subtotals and a grand total.
WITH daily AS (
    SELECT
        repo_id,
        CAST(_insert_time AS DATE) AS stat_date,
        coalesce(max(stars) - min(stars), 0) AS increment
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
),
latest AS (
    SELECT repo_id, owner, language
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo_id ORDER BY _insert_time DESC, record_id DESC, owner DESC, language DESC
    ) = 1
),
facts AS (
    SELECT repo_id, coalesce(category, 'Other') AS category, owner, increment
    FROM daily JOIN latest USING (repo_id) LEFT JOIN language_categories ON language_name = language
)
SELECT
    CASE grouping(category, owner) WHEN 0 THEN 'owner' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
    category,
    owner,
    count(DISTINCT repo_id) AS repo_cnt,
    CAST(coalesce(sum(increment), 0) AS BIGINT) AS stars_added
FROM facts
GROUP BY ROLLUP (category, owner)
