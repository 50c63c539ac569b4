-- Every version of a repository's attributes, with the day it was first listed.
WITH staging AS (
    SELECT
        repo_id,
        max(repo_name) AS repo_name,
        max(owner) AS owner,
        max(description) AS description,
        max(url) AS url,
        -- The greatest list, with a null element below any text.
        arg_max(topics, [coalesce('=' || topic, '') FOR topic IN topics]) AS topics,
        max(license) AS license,
        max(is_fork) AS is_fork,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(event_time, 10) AS DATE) END
            AS snapshot_date
    FROM repo_observations
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
versions AS (
    SELECT
        repo_id, repo_name, owner, owner || '/' || repo_name AS full_name, description, url, topics, license,
        is_fork, min(snapshot_date) AS first_trending_date
    FROM staging
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN topics IS NOT NULL THEN coalesce(array_to_string(topics, ','), '') END AS topics)
FROM versions
