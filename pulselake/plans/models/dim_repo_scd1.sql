-- Each repository with the attributes of its last day.
WITH dated AS (
    SELECT
        *,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(event_time, 10) AS DATE) END
            AS event_day
    FROM repo_observations
),
spans AS (
    SELECT *, min(event_day) OVER repo AS first_trending_date, max(event_day) OVER repo AS last_seen_date
    FROM dated
    WHERE repo_id IS NOT NULL
    WINDOW repo AS (PARTITION BY repo_id)
),
repos AS (
    SELECT
        repo_id,
        first_trending_date,
        last_seen_date,
        max(repo_name) AS repo_name,
        max(owner) AS owner,
        max(description) AS description,
        max(url) AS url,
        -- The greatest list, with a null element below any text.
        arg_max(topics, [coalesce('=' || topic, '') FOR topic IN topics]) AS topics,
        max(license) AS license,
        max(is_fork) AS is_fork,
        max(created_at) AS created_at
    FROM spans
    WHERE event_day = last_seen_date
    GROUP BY ALL
)
SELECT
    repo_id,
    repo_name,
    owner,
    CASE WHEN starts_with(repo_name, owner || '/') THEN repo_name ELSE owner || '/' || repo_name END AS full_name,
    description,
    url,
    CASE WHEN topics IS NOT NULL THEN coalesce(array_to_string(topics, ','), '') END AS topics,
    license,
    CAST(NULL AS BOOLEAN) AS is_archived,
    is_fork,
    created_at,
    first_trending_date,
    last_seen_date
FROM repos
