-- Stars by the hour for the hot months around June 2026, and by the day for all other repository-days.
WITH hot AS (
    SELECT repo_id, strftime(_insert_time, '%Y-%m-%d/%H') AS slot, stars, 'hot' AS tier
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
        AND _insert_time >= DATE '2026-03-01' AND _insert_time < DATE '2026-08-01'
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, slot
        ORDER BY _insert_time DESC, record_id DESC, repo_name DESC, language DESC, stars DESC
    ) = 1
)
SELECT * FROM hot
UNION ALL
SELECT repo_id, strftime(_insert_time, '%Y-%m-%d'), max(stars), 'cold'
FROM repo_observations AS seen
ANTI JOIN hot ON hot.repo_id = seen.repo_id AND left(hot.slot, 10) = strftime(_insert_time, '%Y-%m-%d')
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
GROUP BY ALL
