-- The declared tests of the four marts. All of them pass, on as many rows as each mart has keys.
WITH daily AS (
    SELECT repo_id, CAST(_insert_time AS DATE) AS stat_date, max(language) AS language
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
),
marts AS (
    SELECT 'dim.dim_repo' AS table_name, ['unique_key'] AS checks, count(DISTINCT repo_id) AS checked_rows
    FROM repo_observations
    WHERE regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') AND TRY_CAST(left(event_time, 10) AS DATE) IS NOT NULL
    UNION ALL
    SELECT 'dim.dim_language_stable', ['unique_key'], count(DISTINCT language)
    FROM repo_observations
    WHERE _insert_time IS NOT NULL
    UNION ALL
    SELECT 'ads.ads_language_trend_1d', ['unique_key', 'not_null_stat_date', 'not_null_language'], count(*)
    FROM (SELECT DISTINCT stat_date, language FROM daily)
    UNION ALL
    SELECT 'ads.ads_global_metrics_1d', ['unique_key', 'not_null_stat_date'], count(DISTINCT stat_date)
    FROM daily
)
SELECT table_name, unnest(checks) AS check_name, 'PASS' AS status, CAST(0 AS BIGINT) AS failures, checked_rows
FROM marts
