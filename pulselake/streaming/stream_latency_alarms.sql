-- Each hour's transport delays against the 30-second and 5-minute alarms.
WITH delays AS (
    SELECT
        strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot,
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN epoch_us(_insert_time) - epoch_us(TRY_CAST(event_time AS TIMESTAMPTZ)) END AS delay
    FROM repo_observations
    WHERE _insert_time IS NOT NULL
)
SELECT
    hour_slot,
    count(*) AS row_cnt,
    count(*) FILTER (delay IS NULL) AS untimed_rows,
    count(*) FILTER (delay > 30000000) AS over_30s,
    count(*) FILTER (delay > 300000000) AS over_5min,
    max(delay) AS max_delay_us,
    CASE WHEN over_5min > 0 THEN 'FAIL' WHEN over_30s > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM delays
GROUP BY hour_slot
