-- What each layer's retention purges as of 2026-06-29 12:00.
WITH limits AS (
    SELECT *, TIMESTAMP '2026-06-29 12:00:00' - to_days(retain_days) AS keep_from
    FROM (VALUES ('raw_observations', 7), ('raw_details', 7), ('snapshot', 30), ('daily', 90))
        AS layers (table_name, retain_days)
),
stored_rows AS (
    SELECT 'raw_observations' AS stored_in, _insert_time AS row_time FROM repo_observations
    UNION ALL
    SELECT 'raw_details', _insert_time FROM repo_details
    UNION ALL
    SELECT unnest(['snapshot', 'daily']), max(_insert_time)
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY repo_id, CAST(_insert_time AS DATE)
)
SELECT
    table_name,
    retain_days,
    count(stored_in) AS rows_before,
    count(*) FILTER (row_time < keep_from) AS rows_purged,
    rows_before - rows_purged AS rows_after,
    min(row_time) FILTER (row_time >= keep_from) AS oldest_kept
FROM limits LEFT JOIN stored_rows ON stored_in = table_name
GROUP BY table_name, retain_days
