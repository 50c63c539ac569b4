-- All delays of each day in order, among which approx_latency_percentiles picks.
SELECT CAST(_insert_time AS DATE), list(delay ORDER BY delay)
FROM (
    SELECT *, epoch_us(_insert_time) - epoch_us(TRY_CAST(event_time AS TIMESTAMPTZ)) AS delay
    FROM repo_observations
    WHERE regexp_matches(event_time, 'T.*(Z|[+-]\d\d:\d\d)$')
)
WHERE delay IS NOT NULL
GROUP BY ALL
