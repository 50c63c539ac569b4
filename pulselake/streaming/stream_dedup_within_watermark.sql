-- One delivery per burst of copies that the watermark has closed. Times before 1970 count as its first millisecond.
WITH copies AS (
    SELECT DISTINCT record_id, greatest(_insert_time, TIMESTAMP '1970-01-01 00:00:00.001') AS arrived
    FROM repo_observations
    WHERE record_id IS NOT NULL AND _insert_time IS NOT NULL
),
burst_ends AS (
    SELECT record_id, arrived + INTERVAL 10 SECONDS AS burst_end
    FROM copies
    QUALIFY coalesce(lead(arrived) OVER (PARTITION BY record_id ORDER BY arrived) > burst_end, true)
)
SELECT record_id, count(*) AS deliveries
FROM burst_ends
WHERE burst_end <= (SELECT date_trunc('millisecond', max(arrived)) - INTERVAL 10 SECONDS FROM copies)
GROUP BY record_id
