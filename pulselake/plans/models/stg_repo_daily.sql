-- Each column's maximum per repository and event day.
WITH staging AS (
    SELECT
        repo_id,
        max(repo_name) AS repo_name,
        max(language) AS language,
        max(stars) AS stars,
        max(forks) AS forks,
        -- The greatest list, with a null element below any text.
        arg_max(topics, [coalesce('=' || topic, '') FOR topic IN topics]) AS topics,
        max(description) AS description,
        max(url) AS url,
        max(owner) AS owner,
        max(license) AS license,
        max(is_fork) AS is_fork,
        max(crawl_batch) AS source_batch,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(event_time, 10) AS DATE) END
            AS snapshot_date
    FROM repo_observations
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN topics IS NOT NULL THEN coalesce(array_to_string(topics, ','), '') END AS topics)
FROM staging
