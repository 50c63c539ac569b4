-- Every poll's rows in both raw tables, and the gap since its collector's previous poll.
WITH delivered AS (
    SELECT crawl_batch, repo_id, true AS is_observation FROM repo_observations
    UNION ALL
    SELECT crawl_batch, NULL, false FROM repo_details
),
polls AS (
    SELECT
        crawl_batch,
        left(crawl_batch, 14) AS collector_run,
        epoch_ms(CAST(right(crawl_batch, 13) AS BIGINT)) AS polled_at,
        count(*) FILTER (is_observation) AS observation_rows,
        count(DISTINCT repo_id) AS repo_cnt,
        count(*) FILTER (NOT is_observation) AS detail_rows
    FROM delivered
    WHERE regexp_full_match(crawl_batch, '[0-9]{14}_[0-9]{13}')
    GROUP BY crawl_batch
)
SELECT
    *,
    epoch_ms(polled_at) - epoch_ms(lag(polled_at) OVER (PARTITION BY collector_run ORDER BY polled_at)) AS gap_ms
FROM polls
