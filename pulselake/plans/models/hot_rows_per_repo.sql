-- The rows of hot_bucketed_layout, without the bucket.
SELECT repo_id, count(DISTINCT slot) AS hot_rows, min(slot) AS first_slot, max(slot) AS last_slot
FROM (SELECT *, strftime(_insert_time, '%Y-%m-%d/%H') AS slot FROM repo_observations)
WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND slot IS NOT NULL
GROUP BY repo_id
