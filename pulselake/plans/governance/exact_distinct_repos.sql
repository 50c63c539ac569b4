-- The counts that approx_distinct_repos estimates.
SELECT language, period, count(*), count(DISTINCT repo_id)
FROM (
    SELECT *, unnest([strftime(_insert_time, '%Y-%m-%d'), strftime(_insert_time, '%Y-%m'), 'all']) AS period
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
)
GROUP BY ALL
