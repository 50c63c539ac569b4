-- The age of each language's newest row as of 2026-06-29 12:00.
SELECT
    language,
    max(_insert_time) FILTER (_insert_time <= TIMESTAMP '2026-06-29 12:00:00') AS latest_time,
    (epoch_us(TIMESTAMP '2026-06-29 12:00:00') - epoch_us(latest_time)) // 1000 AS age_ms,
    CASE WHEN age_ms IS NULL OR age_ms > 300000 THEN 'FAIL' WHEN age_ms > 30000 THEN 'WARN' ELSE 'PASS' END
        AS status
FROM repo_observations
GROUP BY language
