-- The hot rows of each month, and whether the window around June 2026 keeps them.
WITH hot AS (
    SELECT DISTINCT repo_id, strftime(_insert_time, '%Y-%m-%d/%H') AS hour_slot, strftime(_insert_time, '%Y-%m')
        AS part_month
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND repo_name IS NOT NULL
)
SELECT
    part_month,
    count(*) AS rows_before,
    count(DISTINCT repo_id) AS repo_cnt,
    if(part_month BETWEEN '2026-03' AND '2026-07', 'kept', 'expired') AS outcome,
    if(outcome = 'kept', count(*), 0) AS rows_after
FROM hot
GROUP BY part_month
